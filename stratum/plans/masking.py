"""Masked copies of tables for unprivileged readers, by a policy that names one rule per column."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DateType, NumericType, StringType, TimestampNTZType, TimestampType

from stratum.plans.common import Tables, param_key


class MaskingRule(NamedTuple):
    """How unprivileged readers see one column.

    'email' keeps the first character. 'default' hides the value behind a constant of its type. 'partial' keeps the first
    ``prefix`` and last ``suffix`` characters around ``padding``, or shows the padding alone when the value is shorter."""

    table: str
    column: str
    kind: str
    prefix: int = 0
    padding: str = ""
    suffix: int = 0


POLICY = [
    MaskingRule("employees", "email", "email"),
    MaskingRule("customer_cache", "email", "email"),
    MaskingRule("employees", "salary", "default"),
    MaskingRule("sensitive_data", "salary", "default"),
    MaskingRule("sensitive_data", "bank_account", "default"),
    MaskingRule("sensitive_data", "ssn", "partial", 0, "****-**-", 4),
    MaskingRule("sensitive_data", "credit_card", "partial", 0, "****-", 4),
]


def masked(rule: MaskingRule, of: DataType) -> Column:
    """The column under ``rule``; NULL stays NULL and the type stays as it was."""
    value = F.col(rule.column)
    if rule.kind == "default":
        for kind, shown in ((StringType, "XXXX"), (NumericType, 0), (BooleanType, False),
                            ((DateType, TimestampType, TimestampNTZType), "1900-01-01")):
            if isinstance(of, kind):
                return F.when(value.isNotNull(), F.lit(shown).cast(of))
        return F.lit(None).cast(of)  # nested values have no constant that hides them
    if not isinstance(of, StringType):
        raise ValueError(f"{rule.kind} masks text, but {rule.table}.{rule.column} is {of.simpleString()}")
    if rule.kind == "email":
        return F.concat(F.substring(value, 1, 1), F.lit("XXX@XXXX.com"))
    if rule.kind == "partial":
        ends = F.concat(F.substring(value, 1, rule.prefix), F.lit(rule.padding), F.substring(value, -rule.suffix, rule.suffix))
        return F.when(F.length(value) >= rule.prefix + rule.suffix, ends).when(value.isNotNull(), rule.padding)
    raise ValueError(f"no masking rule {rule.kind}")


def masked_table(table: DataFrame, rules: list[MaskingRule]) -> DataFrame:
    """``table`` with the columns of ``rules`` masked and all others as they were."""
    if len({r.column for r in rules}) < len(rules) or not {r.column for r in rules} <= set(table.columns):
        raise ValueError(f"the policy names a column twice or one that {rules[0].table} lacks")
    return table.withColumns({r.column: masked(r, table.schema[r.column].dataType) for r in rules})


def apply_masking_policy(spark: SparkSession, source_dir: str, policy: list[MaskingRule] = POLICY) -> DataFrame:
    """Write a masked copy of each table of the policy; return every masked value with its row's key."""
    t = Tables(spark, source_dir)
    store, key = t.store(), param_key("masked", *policy)
    reports = []
    for name in dict.fromkeys(r.table for r in policy):
        rules = [r for r in policy if r.table == name]
        copy = spark.read.parquet(store.commit(masked_table(getattr(t, name), rules), f"masked_{name}", key))
        values = F.array(*[F.struct(F.lit(r.column).alias("column_name"), F.col(r.column).cast("string").alias("masked")) for r in rules])
        reports.append(copy.select(F.lit(name).alias("table_name"), F.col(copy.columns[0]).cast("bigint").alias("record_key"),
                                   F.inline(values)))
    out = reports[0]
    for report in reports[1:]:
        out = out.unionByName(report)
    return out


APPLY_MASKING_POLICY_SQL = """
SELECT 'employees' AS table_name, employee_id AS record_key, unnest(['email', 'salary']) AS column_name,
       unnest([left(email, 1) || 'XXX@XXXX.com', CASE WHEN salary IS NOT NULL THEN '0.00' END]) AS masked FROM employees
UNION ALL SELECT 'customer_cache', customer_id, 'email', left(email, 1) || 'XXX@XXXX.com' FROM customer_cache
UNION ALL
SELECT 'sensitive_data', data_id, unnest(['salary', 'bank_account', 'ssn', 'credit_card']),
       unnest([CASE WHEN salary IS NOT NULL THEN '0.00' END, CASE WHEN bank_account IS NOT NULL THEN 'XXXX' END,
               '****-**-' || CASE WHEN length(ssn) >= 4 THEN right(ssn, 4) WHEN ssn IS NOT NULL THEN '' END,
               '****-' || CASE WHEN length(credit_card) >= 4 THEN right(credit_card, 4) WHEN credit_card IS NOT NULL THEN '' END])
FROM sensitive_data
"""
