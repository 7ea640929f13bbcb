"""Staff records: access policies, masks, encryption, constraints, keys and schema changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.operators import governance as gov
from tributary.operators import ordered
from tributary.operators.merge import unique_by_key
from tributary.operators.policies import MaskRule, Policy, RowRule, access_review, define, view_for
from tributary.session import materialize, work_dir
from tributary.sources.tables import table

ADMINS = "hr_admin"
OUTSIDER = gov.Reader("analyst-reader", frozenset({"staff"}))
PII = ["first_name", "middle_name", "last_name", "birth_date", "ssn", "email"]


def _staff(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "employees")


STAFF_ROWS = RowRule("staff_rows", {"role": "STRING"}, f"array_contains(`groups`, '{ADMINS}') OR role IN ('engineer', 'analyst')")
HASHED = MaskRule("staff_hashed", f"NOT array_contains(`groups`, '{ADMINS}')", "md5(value)")
REDACTED = MaskRule("staff_redacted", f"NOT array_contains(`groups`, '{ADMINS}')", "'[REDACTED]'")
STAFF_POLICY = Policy(STAFF_ROWS, {"ssn": HASHED, "email": REDACTED, "salary": REDACTED})


def _view(spark: SparkSession, root: str, name: str, policy: Policy) -> DataFrame:
    """The staff table as an outsider may see it, registered as temporary view ``name``."""
    define(spark, policy.rules())
    view_for(_staff(spark, root), policy, sorted(OUTSIDER.groups)).createOrReplaceTempView(name)
    return spark.table(name)


def employees_row_filter(spark: SparkSession, root: str) -> DataFrame:
    """Non-members of the admin group see only engineers and analysts, through a view."""
    return _view(spark, root, "employees_for_reader", Policy(STAFF_ROWS))


def employees_mask_hash(spark: SparkSession, root: str) -> DataFrame:
    return _view(spark, root, "employees_ssn_masked", Policy(masks={"ssn": HASHED}))


def employees_mask_redact(spark: SparkSession, root: str) -> DataFrame:
    return _view(spark, root, "employees_redacted", Policy(masks={"email": REDACTED, "salary": REDACTED}))


def employees_access_review(spark: SparkSession, root: str) -> DataFrame:
    """What members of the admin group and all others see of each staff column, under all policies together."""
    define(spark, STAFF_POLICY.rules())
    return access_review(_staff(spark, root), STAFF_POLICY, {ADMINS: [ADMINS], "other": []})


def employees_mask_by_tag(spark: SparkSession, root: str) -> DataFrame:
    """Tags are stored with the written table's schema; the mask reads them back."""
    tagged = gov.tag_columns(_staff(spark, root), {c: ["pii"] for c in PII})
    stored = materialize(spark, tagged, "employees_tagged")
    return gov.mask_tagged(stored, "pii", OUTSIDER, ADMINS)


def country_keys(staff: DataFrame) -> DataFrame:
    """Stand-in key table: countries not starting with ``A``, key = first 16 hex digits of
    the MD5 of the name (a 16-byte AES key)."""
    countries = staff.select("country").where(F.col("country").isNotNull() & ~F.col("country").startswith("A"))
    return countries.distinct().select("country", F.substring(F.md5("country"), 1, 16).alias("aes_key"))


def encrypt_emails(spark: SparkSession, staff: DataFrame, keys: DataFrame) -> DataFrame:
    """Store e-mails encrypted with their country's key (AES-GCM); rows without a key
    are dropped."""
    enc = staff.join(keys, "country", "inner").select(
        "id", "country", F.aes_encrypt(F.col("email"), F.col("aes_key")).alias("email_enc")
    )
    return materialize(spark, enc, "employees_encrypted")


def decrypt_emails(stored: DataFrame, keys: DataFrame) -> DataFrame:
    return stored.join(keys, "country", "inner").select(
        "id", "country", F.aes_decrypt(F.col("email_enc"), F.col("aes_key")).cast("string").alias("email")
    )


def employees_encrypt(spark: SparkSession, root: str) -> DataFrame:
    staff = _staff(spark, root)
    keys = materialize(spark, country_keys(staff), "employees_country_keys")
    return decrypt_emails(encrypt_emails(spark, staff, keys), keys)


def staff_rules() -> dict:
    """Named constraints on a staff batch."""
    return {
        "salary_range": (F.col("salary") > 0) & (F.col("salary") < 1_000_000),
        "id_not_null": F.col("id").isNotNull(),
    }


def write_checked(spark: SparkSession, batch: DataFrame, rules: dict | None = None) -> DataFrame:
    """Check every rule first; write the batch only when no rule is violated."""
    rules = rules or staff_rules()
    report = materialize(spark, gov.check_constraints(batch, rules), "employees_violations")
    if report.where(~F.col("batch_accepted")).limit(1).count() == 0:
        batch.write.mode("append").parquet(work_dir(spark, "employees_checked"))
    return report


def employees_constraint_check(spark: SparkSession, root: str) -> DataFrame:
    return write_checked(spark, _staff(spark, root))


class GeneratedColumnMismatch(ValueError):
    """A writer supplied generated-column values that disagree with their definition."""


GENERATED = {"birth_year": F.year, "birth_month": F.month}


def with_generated(batch: DataFrame) -> DataFrame:
    """Add the generated columns; values a writer supplied must equal the generated ones
    (NULL-safe), otherwise the batch is rejected."""
    supplied = [c for c in GENERATED if c in batch.columns]
    if supplied:
        bad = F.lit(False)
        for c in supplied:
            bad = bad | ~F.col(c).eqNullSafe(GENERATED[c]("birth_date"))
        if batch.where(bad).limit(1).count():
            raise GeneratedColumnMismatch(f"supplied values disagree with generated columns {supplied}")
    out = batch
    for c, part in GENERATED.items():
        out = out.withColumn(c, part("birth_date").cast("int"))
    return out


def employees_generated_columns(spark: SparkSession, root: str) -> DataFrame:
    stored = materialize(spark, with_generated(_staff(spark, root)), "employees_generated")
    return stored.select("id", "birth_date", "birth_year", "birth_month")


def assign_keys(staff: DataFrame, start_after: int = 0, step: int = 1) -> DataFrame:
    """Dense surrogate keys in ascending id order after ``start_after``. Ranks come from
    bucketed running counts, not one global sort."""
    rows = unique_by_key(staff, ["id"])
    ids = rows.select(F.lit(0).alias("__g"), "id", F.lit(1).cast("bigint").alias("one"))
    ranked = ordered.running_totals(ids, ["__g"], "id", ["one"])
    return ranked.select("id", (F.lit(start_after) + F.col("cum_one") * step).cast("bigint").alias("employee_key"))


def employees_identity_column(spark: SparkSession, root: str) -> DataFrame:
    return assign_keys(_staff(spark, root))


def key_audit(df: DataFrame, key: str) -> DataFrame:
    """Key values held by several rows (and NULL keys), with counts of rows and of
    distinct full rows."""
    return (
        df.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.count_distinct(F.struct(*[F.col(c) for c in df.columns])).alias("distinct_rows"),
        )
        .where((F.col("occurrences") > 1) | F.col(key).isNull())
    )


def employees_key_audit(spark: SparkSession, root: str) -> DataFrame:
    return key_audit(_staff(spark, root), "id")


MIGRATED_ORDER = [
    "id", "first_name", "middle_name", "last_name", "email", "gender", "birth_date", "hired_year",
    "salary", "country", "city", "postal_code", "role", "level",
]


def migrate(staff: DataFrame) -> DataFrame:
    """Add hired_year, move email, rename zip_code, widen salary and drop ssn."""
    return (
        staff.withColumn("hired_year", F.lit(None).cast("int"))
        .withColumnRenamed("zip_code", "postal_code")
        .withColumn("salary", F.col("salary").cast("bigint"))
        .drop("ssn")
        .select(*MIGRATED_ORDER)
    )


def employees_migrate(spark: SparkSession, root: str) -> DataFrame:
    """One rewrite into a new folder: the dropped column's data is not carried over."""
    return materialize(spark, migrate(_staff(spark, root)), "employees_migrated")


def declared_schema(staff: DataFrame) -> T.StructType:
    """Stand-in declaration: ``email`` declared as ``Email``, salary BIGINT, no level."""
    fields = []
    for f in staff.schema.fields:
        if f.name == "level":
            continue
        if f.name == "email":
            f = T.StructField("Email", f.dataType)
        elif f.name == "salary":
            f = T.StructField("salary", T.LongType())
        fields.append(f)
    return T.StructType(fields)


def employees_schema_conform(spark: SparkSession, root: str) -> DataFrame:
    """Every schema problem of the batch; a batch with problems is not written."""
    staff = _staff(spark, root)
    problems = gov.schema_problems(staff.schema, declared_schema(staff))
    if not problems:
        staff.write.mode("append").parquet(work_dir(spark, "employees_conformed"))
    return spark.createDataFrame(problems, "column_name STRING, problem STRING")


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

EMPLOYEES_ROW_FILTER_SQL = "SELECT * FROM employees WHERE role IN ('engineer', 'analyst')"
EMPLOYEES_MASK_HASH_SQL = "SELECT * REPLACE (md5(ssn) AS ssn) FROM employees"
EMPLOYEES_MASK_REDACT_SQL = """
SELECT * REPLACE (CASE WHEN salary IS NOT NULL THEN '[REDACTED]' END AS salary,
                  CASE WHEN email IS NOT NULL THEN '[REDACTED]' END AS email) FROM employees
"""
EMPLOYEES_MASK_BY_TAG_SQL = """
SELECT * REPLACE (md5(first_name) AS first_name, md5(middle_name) AS middle_name, md5(last_name) AS last_name,
                  md5(strftime(birth_date, '%Y-%m-%d %H:%M:%S')) AS birth_date, md5(ssn) AS ssn, md5(email) AS email)
FROM employees
"""
EMPLOYEES_ENCRYPT_SQL = """
SELECT id, country, email FROM employees WHERE country IS NOT NULL AND NOT starts_with(country, 'A')
"""
EMPLOYEES_CONSTRAINT_CHECK_SQL = """
WITH v AS (SELECT 'salary_range' AS rule, count_if(NOT COALESCE(salary > 0 AND salary < 1000000, true)) AS violations
           FROM employees
           UNION ALL
           SELECT 'id_not_null', count_if(id IS NULL) FROM employees)
SELECT rule, violations, MAX(violations) OVER () = 0 AS batch_accepted FROM v
"""
EMPLOYEES_GENERATED_COLUMNS_SQL = """
SELECT id, birth_date, CAST(year(birth_date) AS INTEGER) AS birth_year, CAST(month(birth_date) AS INTEGER) AS birth_month
FROM employees
"""
EMPLOYEES_IDENTITY_COLUMN_SQL = """
SELECT id, row_number() OVER (ORDER BY id) AS employee_key FROM (SELECT DISTINCT id FROM employees)
"""
EMPLOYEES_KEY_AUDIT_SQL = """
SELECT id, COUNT(*) AS occurrences, COUNT(DISTINCT e) AS distinct_rows
FROM (SELECT id, employees AS e FROM employees) GROUP BY id HAVING COUNT(*) > 1 OR id IS NULL
"""
EMPLOYEES_MIGRATE_SQL = """
SELECT id, first_name, middle_name, last_name, email, gender, birth_date, NULL::INTEGER AS hired_year,
       CAST(salary AS BIGINT) AS salary, country, city, zip_code AS postal_code, role, level FROM employees
"""
EMPLOYEES_SCHEMA_CONFORM_SQL = """
SELECT * FROM (VALUES ('level', 'extra'), ('email', 'case'), ('salary', 'type')) t(column_name, problem)
"""

_STAFF_COLUMNS = ["id", "first_name", "middle_name", "last_name", "gender", "birth_date", "ssn", "salary", "email", "country", "city", "zip_code", "role", "level"]
EMPLOYEES_ACCESS_REVIEW_SQL = " UNION ALL ".join(
    f"""
SELECT '{reader}' AS reader, '{c}' AS column_name, count(*) AS rows_visible, {"0" if masked else f"count({c})"} AS clear, {f"count({c})" if masked else "0"} AS masked,
       count(*) - count({c}) AS "empty"
FROM employees WHERE {condition}"""
    for reader, condition in [("hr_admin", "true"), ("other", "role IN ('engineer', 'analyst')")]
    for c in _STAFF_COLUMNS
    for masked in [reader == "other" and c in ("ssn", "email", "salary")]
)
