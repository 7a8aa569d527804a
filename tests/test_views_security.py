"""View, join and protection queries against DuckDB references, and protection round trips."""

import base64
import os
import subprocess
import sys

import pytest

from conftest import assert_columns
from stratum.plans import security as S


def test_encrypt_then_decrypt(spark, sf_dir, duck):
    enc = S.encrypt_sensitive(spark, sf_dir)
    assert_columns(enc, "data_id bigint, employee_id bigint, enc_ssn binary, enc_card binary, enc_account binary, "
                        "enc_salary binary, encryption_date timestamp_ntz")
    assert enc.count() == duck.execute("select count(*) from sensitive_data").fetchone()[0]
    rep = S.decrypt_report(spark, sf_dir)
    assert_columns(rep, "data_id bigint, employee_id bigint, full_name string, department string, masked_ssn string, "
                        "card_last4 string, salary decimal(18,2)")
    want = {r[0]: r[1:] for r in duck.execute(
        "select s.data_id, s.salary, right(regexp_replace(s.credit_card, '[^0-9]', '', 'g'), 4), "
        "case when length(regexp_replace(s.ssn, '[^0-9]', '', 'g')) = 9 then '****-**-' || right(regexp_replace(s.ssn, '[^0-9]', '', 'g'), 4) end "
        "from sensitive_data s join employees e on e.employee_id = s.employee_id").fetchall()}
    got = {r.data_id: (r.salary, r.card_last4, r.masked_ssn) for r in rep.collect()}
    assert got == want


def test_wrong_key_gives_nulls(spark, sf_dir):
    rep = S.decrypt_report(spark, sf_dir, key=b"\x01" * 32)
    assert rep.filter("masked_ssn is not null or salary is not null or card_last4 is not null").count() == 0
    assert rep.count() > 0


PROTECT = """
import sys
from stratum.plans import security
from stratum.session import local_session
spark = local_session("protect", cores="2")
key = bytes(range(65, 97))  # made up for the test
security.encrypt_sensitive(spark, sys.argv[1], key=key)
security.decrypt_columns(security.encrypt_sensitive(spark, sys.argv[1], key=key), spark.read.parquet(sys.argv[1] + "/employees.parquet"), key).collect()
spark.stop()
"""


def test_key_is_not_logged(sf_dir, tmp_path):
    conf = {"spark.eventLog.enabled": "true", "spark.eventLog.compress": "false", "spark.eventLog.rolling.enabled": "false",
            "spark.eventLog.dir": f"file://{tmp_path}", "stratum.output.dir": f"{tmp_path}/out"}
    options = " ".join(f"--conf {k}={v}" for k, v in conf.items()) + " pyspark-shell"
    subprocess.run([sys.executable, "-c", PROTECT, sf_dir], check=True, timeout=120,
                   env=os.environ | {"PYSPARK_SUBMIT_ARGS": options, "PYTHONPATH": os.pathsep.join(p for p in sys.path if p)})
    log = "".join(p.read_text() for p in tmp_path.iterdir() if p.is_file() and not p.name.endswith(".crc"))
    key = bytes(range(65, 97))
    assert "aes_encrypt" in log.lower() or "aesEncrypt" in log
    assert key.hex() not in log.lower() and key.decode()[:20] not in log and base64.b64encode(key).decode() not in log
