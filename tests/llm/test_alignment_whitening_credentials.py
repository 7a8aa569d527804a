"""Token alignment and whitening against brute force, secrets in small made-up sources."""

import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratum.llm import alignment, credentials, whitening

TEXTS = [None, "", " ", "a ", "one two", "one two", "  lead\n  and\ttail  ", "a ▁ b", "<|endoftext|> x <s>", "{\r } ;\r\n", "\x00 \x1c  b",
         "日本語 ①ﬁ 　 x", "don't 'll 12 345", "x" * 30_000, "word " * 9_000 + "end"]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents with a repeated id, a null id and columns named like those of the results."""
    return spark.createDataFrame([(None if i == 4 else i % 12, t, "s", 1, 2) for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, groups string, n_a int, links int")


def brute_force(text):
    """Numbers of tokens, groups and links, byte by byte."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letters = alignment.byte_letters()
    ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids if text else [], b.encode(text or "")
    spelled_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
    spelled_b = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in map(b.id_to_piece, ids_b)]
    if not text or b"".join(spelled_a) != (" " + text).encode() or b"".join(spelled_b) != (" " + text).encode():
        return 0, 0, "", []
    ends_a, ends_b = np.cumsum([len(s) for s in spelled_a]).tolist(), np.cumsum([len(s) for s in spelled_b]).tolist()
    cuts = sorted(set(ends_a) & set(ends_b))
    groups = [",".join(str(i) for i, e in zip(ids_a, ends_a) if low < e <= high) + "|"
              + ",".join(str(i) for i, e in zip(ids_b, ends_b) if low < e <= high) for low, high in zip([0, *cuts], cuts)] if len(cuts) < 3000 else None
    of_a, of_b = dict(zip(ends_a, ids_a)), dict(zip(ends_b, ids_b))
    return len(ids_a), len(ids_b), ";".join(groups) if groups else None, [(of_a[c], of_b[c]) for c in cuts]


def test_alignment_equals_brute_force(docs):
    want = [brute_force(t) for t in TEXTS]
    counts = Counter(link for w in want for link in w[3])
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    got = alignment.align_tokens(docs.coalesce(1))
    rows = alignment.with_link_counts(got).collect()
    assert len(rows) == len(TEXTS) and rows[4].doc_id is None
    for row, full, (n_a, n_b, groups, links) in zip(rows, got.collect(), want):
        assert (row.n_a, row.n_b) == (n_a, n_b) and full.links == [a << 32 | b for a, b in links]
        assert groups is None or row.groups == groups
        assert row.count_sum == sum(counts[link] for link in links)
        assert row.n_best == sum(counts[link] == best[link[1]] for link in links)


def test_alignment_of_no_documents(docs):
    assert alignment.with_link_counts(alignment.align_tokens(docs.limit(0))).count() == 0


def vectors(spark, rows):
    return spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<float>").select(
        "vec_id", whitening.fixed_point(F.col("embedding")).alias("x"))


def test_whitening_equals_a_plain_decomposition(spark):
    rng = np.random.default_rng(3)
    rows = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * 4).astype(np.float32)
    rows[:, 5] = rows[:, 0]  # one direction without variance
    odd = [None, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("-inf")] * 6, [1.0, 2.0], []]
    got = whitening.whiten(vectors(spark, [*odd, *rows.tolist()])).toPandas()
    x = np.floor(64 * rows.astype(float)) + 1_000_000
    y = x - x.mean(0)
    values, directions = np.linalg.eigh(y.T @ y / len(y))
    values, directions = values[::-1][:5], directions[:, ::-1][:, :5]
    assert sorted(got.component.unique()) == [1, 2, 3, 4, 5] and set(got.vec_id) == set(range(6, 306))
    table = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    np.testing.assert_allclose(np.abs(table), np.abs(y @ directions / np.sqrt(values)), atol=1e-8)
    np.testing.assert_allclose(got.explained[:5], values / values.sum(), rtol=1e-10)
    assert got.identity_error.nunique() == 1 and got.identity_error[0] < 1e-10
    whole = x.astype(int).astype(object)
    exact = ((len(x) * whole - whole.sum(0)) ** 2).sum(1)
    assert got.drop_duplicates("vec_id").sort_values("vec_id").deviation.tolist() == exact.tolist()


def test_whitening_without_variance_and_with_huge_entries(spark):
    assert whitening.whiten(vectors(spark, [])).count() == 0
    assert whitening.whiten(vectors(spark, [[1.0, 2.0]] * 3)).count() == 0
    assert whitening.whiten(vectors(spark, [[], None])).count() == 0
    got = whitening.whiten(vectors(spark, [[1e30, 0.0], [0.0, 0.0], [0.5, 3.0]])).collect()
    assert len(got) == 6 and all(np.isfinite(r.whitened) for r in got)


# A source file made up for this test; none of its values is a real credential.
SOURCE = '''K = "Zk93hfQ2lmP0"
client.api_secret = K
max_tokens: 123456789012
<add key="DbPassword" value="hunter2!Xy"/>
<sessionToken>a8F3kk2LmNop</sessionToken>
db_password: ${DB_PASS}
"privateKey" : "Qm3vLx81Pz", "token_count": "abcdefgh1234"
connect(password=PW)
PW = 'r4nd0m-Thing'
greeting = "Qm3vLx81Pz0000"
the secret: wonderful things
'''


def test_literals_that_reach_a_telling_name():
    found = [SOURCE[a:b] for a, b, kind in credentials.find_secrets(SOURCE) if kind == "literal"]
    assert found == ["Zk93hfQ2lmP0", "hunter2!Xy", "a8F3kk2LmNop", "Qm3vLx81Pz", "r4nd0m-Thing"]


def test_patterns_follow_their_rules(spark):
    """Made-up keys. A match that is too short still uses up its text."""
    texts = ['Token = "abcdefghijkl"', 'token=password":abcdefghijklmnop', "secret:short", "AKIA" + "B" * 14 + " AKIA" + "B" * 13,
             "é 0123456789abcdef0 0123456789abcde", "to\u212aen=abcdefghijklmnop", None, ""]
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, spans int").coalesce(1) \
        .select(credentials.secrets(F.col("text")).alias("s")).select("s.*").collect()
    base = [",".join(s for s in r.spans.split(",") if not s.startswith("literal")) for r in rows]
    assert base == ["assign:0:21", "", "", "access:0:18", "hex:2:19", "", "", ""]
    assert [(r.n_assign, r.n_access, r.n_hex) for r in rows][:5] == [(1, 0, 0), (0, 0, 0), (0, 0, 0), (0, 1, 0), (0, 0, 1)]
