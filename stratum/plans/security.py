"""Protection of personal data: column encryption, decrypting reports, masking, row-level rules.

Encryption is AES-256-GCM (``aes_encrypt``/``try_aes_decrypt``): random nonces, authenticated, and a
wrong key yields NULL rather than an error. The key is a job parameter. By default it comes from an
environment variable of the calling process or is made up for that process. Queries refer to it as a one-row
table, so it stands neither in the session's settings nor in the text of a plan, which Spark logs.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.text import digits_only
from stratum.plans.common import Tables, param_key

KEY_VARIABLE = "STRATUM_PROTECT_KEY"


@lru_cache(maxsize=1)
def process_key() -> bytes:
    """The protection key of this process (hex in ``STRATUM_PROTECT_KEY``); random when unset."""
    return bytes.fromhex(os.environ.get(KEY_VARIABLE, "")) or os.urandom(32)


def key_column(spark: SparkSession, key: bytes) -> Column:
    """The key as a scalar subquery over a table of one row, whose values no plan shows."""
    if len(key) != 32:
        raise ValueError("the protection key must be 32 bytes (AES-256)")
    return spark.createDataFrame([(bytearray(key),)], "key binary").scalar()


def key_fingerprint(key: bytes) -> str:
    return hashlib.sha256(b"stratum-key-id" + key).hexdigest()[:12]


def normalise_sensitive(df: DataFrame) -> DataFrame:
    """Plaintext normal forms: SSN ddd-dd-dddd (NULL unless exactly nine digits), card digits only,
    account trimmed, salary as plain decimal text."""
    ssn_digits = digits_only(F.col("ssn"))
    ssn = F.when(F.length(ssn_digits) == 9, F.concat_ws(
        "-", F.substring(ssn_digits, 1, 3), F.substring(ssn_digits, 4, 2), F.substring(ssn_digits, 6, 4)))
    return df.select("data_id", "employee_id", ssn.alias("n_ssn"), digits_only(F.col("credit_card")).alias("n_card"),
                     F.trim("bank_account").alias("n_account"), F.col("salary").cast("string").alias("n_salary"),
                     "encryption_date")


def encrypt_columns(df: DataFrame, key: bytes, protected_at: dt.datetime) -> DataFrame:
    k = key_column(df.sparkSession, key)

    def enc(c: str) -> Column:
        return F.when(F.col(c).isNotNull(), F.aes_encrypt(F.col(c).cast("binary"), k, F.lit("GCM")))

    norm = normalise_sensitive(df)
    return norm.select(
        "data_id", "employee_id", enc("n_ssn").alias("enc_ssn"), enc("n_card").alias("enc_card"),
        enc("n_account").alias("enc_account"), enc("n_salary").alias("enc_salary"),
        F.coalesce(F.col("encryption_date"), F.lit(protected_at).cast("timestamp_ntz")).alias("encryption_date"))


def encrypt_sensitive(spark: SparkSession, source_dir: str, key: bytes | None = None,
                      protected_at: str = "2027-01-01 00:00:00") -> DataFrame:
    """Normalise and encrypt the personal columns; write only ciphertext (never plaintext or key)."""
    key = key or process_key()
    t = Tables(spark, source_dir)
    at = dt.datetime.fromisoformat(protected_at)
    path = t.store().commit(encrypt_columns(t.sensitive_data, key, at), "sensitive_protected",
                            param_key(key_fingerprint(key), protected_at))
    return spark.read.parquet(path)


def decrypt_columns(protected: DataFrame, employees: DataFrame, key: bytes) -> DataFrame:
    k = key_column(protected.sparkSession, key)

    def dec(c: str) -> Column:
        return F.try_aes_decrypt(F.col(c), k, F.lit("GCM")).cast("string")

    rows = protected.join(employees.select("employee_id", "full_name", "department"), "employee_id")
    ssn, card, salary = dec("enc_ssn"), dec("enc_card"), dec("enc_salary")
    return rows.select(
        "data_id", "employee_id", "full_name", "department",
        F.when(ssn.isNotNull(), F.concat(F.lit("****-**-"), F.right(ssn, F.lit(4)))).alias("masked_ssn"),
        F.right(card, F.lit(4)).alias("card_last4"),
        salary.try_cast("decimal(18,2)").alias("salary"))


def decrypt_report(spark: SparkSession, source_dir: str, key: bytes | None = None) -> DataFrame:
    """Decrypt the protected table with ``key`` (default: the process's key), join employee names and
    mask the SSN to its last four digits; a wrong key gives NULLs, never an error."""
    t = Tables(spark, source_dir)
    protected = encrypt_sensitive(spark, source_dir)
    return decrypt_columns(protected, t.employees, key or process_key())


def row_level_filter(spark: SparkSession, source_dir: str, viewer_id: int = 1, manager_role: bool = False) -> DataFrame:
    """Rows a viewer may see: their own, their direct reports', or all with the manager role."""
    emp = Tables(spark, source_dir).employees
    if not manager_role:
        emp = emp.filter((F.col("employee_id") == viewer_id) | (F.col("manager_id") == viewer_id))
    return emp.select("employee_id", "manager_id", "full_name", "department", "salary")


ROW_LEVEL_FILTER_SQL = """
SELECT employee_id, manager_id, full_name, department, salary FROM employees WHERE employee_id = 1 OR manager_id = 1
"""


def mask_columns(spark: SparkSession, source_dir: str, privileged: bool = False) -> DataFrame:
    """Dynamic masking: email -> first character + 'XXX@XXXX.com', salary -> 0.00 for unprivileged readers."""
    emp = Tables(spark, source_dir).employees
    if privileged:
        return emp.select("employee_id", "full_name", "email", "salary")
    return emp.select("employee_id", "full_name",
                      F.when(F.col("email").isNotNull(), F.concat(F.substring("email", 1, 1), F.lit("XXX@XXXX.com")))
                      .alias("email"), F.lit(0).cast("decimal(18,2)").alias("salary"))


MASK_COLUMNS_SQL = """
SELECT employee_id, full_name, CASE WHEN email IS NOT NULL THEN substring(email, 1, 1) || 'XXX@XXXX.com' END AS email,
       CAST(0 AS DECIMAL(18,2)) AS salary FROM employees
"""


def sensitive_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employees joined to their sensitive rows (one row per sensitive row with an existing employee)."""
    t = Tables(spark, source_dir)
    rows = t.sensitive_data.join(t.employees.select("employee_id", "full_name", "department"), "employee_id")
    return rows.select("data_id", "employee_id", "full_name", "department", "ssn", "bank_account", "confidential_note")


SENSITIVE_JOIN_SQL = """
SELECT s.data_id, s.employee_id, e.full_name, e.department, s.ssn, s.bank_account, s.confidential_note
FROM sensitive_data s JOIN employees e ON e.employee_id = s.employee_id
"""


def entitlement_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every employee as viewer: rows and salary the row-level rule lets them see.

    Without enumerating viewer x row pairs: a role holder (clearance 5) sees the table totals (two
    scalar subqueries, evaluated once); anyone else sees their own row plus the rows naming them as
    manager (self-managers counted once), from one group-by on manager_id."""
    emp = Tables(spark, source_dir).employees
    all_rows = emp.select(F.count(F.lit(1))).scalar()
    all_salary = emp.select(F.sum("salary")).scalar()
    reports = emp.filter(F.col("manager_id").isNotNull() & (F.col("manager_id") != F.col("employee_id"))) \
        .groupBy(F.col("manager_id").alias("employee_id")).agg(
            F.count(F.lit(1)).alias("n_reports"), F.sum("salary").alias("s_reports"))
    rows = emp.select("employee_id", "salary", (F.col("clearance_level") == 5).alias("has_role")) \
        .join(reports, "employee_id", "left")
    own_rows = F.lit(1) + F.coalesce(F.col("n_reports"), F.lit(0))
    own_salary = F.when(F.col("salary").isNull() & F.col("s_reports").isNull(), F.lit(None)).otherwise(
        F.coalesce(F.col("salary"), F.lit(0)) + F.coalesce(F.col("s_reports"), F.lit(0)))
    role = F.coalesce(F.col("has_role"), F.lit(False))
    return rows.select(
        F.col("employee_id").alias("viewer_id"), role.alias("has_role"),
        F.when(role, all_rows).otherwise(own_rows).cast("bigint").alias("visible_rows"),
        F.when(role, all_salary).otherwise(own_salary).cast("decimal(38,2)").alias("visible_salary"))


ENTITLEMENT_REPORT_SQL = """
SELECT v.employee_id AS viewer_id, coalesce(v.clearance_level = 5, false) AS has_role,
       count(*) AS visible_rows, CAST(sum(r.salary) AS DECIMAL(38,2)) AS visible_salary
FROM employees v JOIN employees r
  ON r.employee_id = v.employee_id OR r.manager_id = v.employee_id OR coalesce(v.clearance_level = 5, false)
GROUP BY 1, 2
"""
