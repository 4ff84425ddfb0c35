"""Findings: the uniform record every check reduces to, and the tables built from them.

A finding says that a check fired (or, for informational checks, what it
measured) for one product, variable and optionally month.  Schema:

``product, check_id, variable, month, impact, parameters, downstream, section,
reference_only, message, stats, run_date``

``stats`` maps measurement names to values; ``reference_only`` marks the
informational findings that are reported but never counted as issues.  Every
table here is small (one row per check, variable or month), so the functions
are ordinary DataFrame transformations without any tuning.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelaudit.operators.rules import RowRule
from panelaudit.sources.tables import Variable

FINDINGS_SCHEMA = T.StructType([
    T.StructField("product", T.StringType()),
    T.StructField("check_id", T.StringType()),
    T.StructField("variable", T.StringType()),
    T.StructField("month", T.DateType()),
    T.StructField("impact", T.StringType()),
    T.StructField("parameters", T.ArrayType(T.StringType())),
    T.StructField("downstream", T.ArrayType(T.StringType())),
    T.StructField("section", T.StringType()),
    T.StructField("reference_only", T.BooleanType()),
    T.StructField("message", T.StringType()),
    T.StructField("stats", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("run_date", T.DateType()),
])

# Report order of check prefixes: section number per prefix; unknown prefixes sort last (99).
SECTION_ORDER = {
    "DQ": 1, "AT": 1, "DF": 1, "TE": 1, "PL": 1, "DO": 1, "RS": 1,
    "SA": 2,
    "LG": 3, "NB": 3, "MD": 3, "LV": 3,
    "BA": 4,
    "RV": 5,
    "TM": 6,
    "TS": 7,
}

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType,
            T.BooleanType)


@dataclass(frozen=True)
class CheckSpec:
    """How one check runs and how its result becomes findings.

    ``shape`` tells how the result reads:

    * ``"row"``: one summary row; a finding when ``fired`` is true.
    * ``"rows"``: one finding per result row where ``fired`` is true (or every row
      when ``fired`` is None), the variable and month taken from ``variable_col``
      and ``month_col`` when given.
    * ``"group"``: one finding per value of ``variable_col`` when any of its rows
      fired; stats are the group's row count and the maxima of its numbers.
    * ``"list"``: the result lists offenders (accounts, months); one finding
      when it is not empty, with the number of entries.
    * ``"info"``: informational; one reference-only finding whenever the check
      could run, with the number of result rows.

    A check with a ``rule`` is a row rule; a run evaluates all such rules in one
    pass over the panel instead of running each ``run`` separately.
    """

    check_id: str
    section: str
    run: Callable[[DataFrame], DataFrame]
    variable: str
    impact: str
    parameters: tuple
    shape: str = "row"
    fired: str | None = "fired"
    variable_col: str | None = None
    month_col: str | None = None
    enabled: bool = True
    needs: tuple = ()
    description: str = ""
    reference_only: bool = False
    reference_only_col: str | None = None
    rule: RowRule | None = None


def _numeric_columns(schema: T.StructType, booleans: bool = True) -> list[str]:
    kinds = _NUMERIC if booleans else tuple(k for k in _NUMERIC if k is not T.BooleanType)
    return [f.name for f in schema.fields if isinstance(f.dataType, kinds)]


def _as_float(v) -> float | None:
    return None if v is None else float(v)


def _message(description: str, stats: dict[str, float]) -> str:
    """Readable message: the check's description followed by its main statistics."""
    shown = ", ".join(f"{k}={v:.6g}" for k, v in stats.items())
    return f"{description}: {shown}" if shown else description


def result_findings(spec: CheckSpec, result: DataFrame, product: str, run_date: dt.date, accounts: int | None = None) -> list[tuple]:
    """The findings of one check result, as rows of ``FINDINGS_SCHEMA``.

    Results shaped by month, variable, segment or cohort are small and are read
    once; a list of offenders (``shape="list"``) is only counted on the cluster.  A
    list of accounts is also set against ``accounts``, the number of all accounts.
    """
    if spec.shape == "list":
        by_account = "eid" in result.columns
        entries, affected = result.agg(F.count(F.lit(1)), F.count("eid") if by_account else F.lit(0)).first()
        stats = {"entries": float(entries)}
        if by_account and accounts:
            stats |= {"accounts_hit": float(affected), "accounts": float(accounts), "account_rate": affected / accounts}
        found = [(spec.variable, None, spec.reference_only, stats)] if entries else []
        return _as_findings(spec, found, product, run_date)
    numeric = _numeric_columns(result.schema)
    booleans = tuple(c for c in numeric if c not in _numeric_columns(result.schema, booleans=False))
    return rows_findings(spec, result.collect(), numeric, product, run_date, booleans)


def rows_findings(spec: CheckSpec, rows: list, numeric: list[str], product: str, run_date: dt.date,
                  booleans: tuple[str, ...] = ()) -> list[tuple]:
    """Findings from the (few) result rows of a check.

    ``numeric`` names the measurement columns, ``booleans`` those among them that
    are flags (left out of a group's maxima).
    """
    found: list[tuple[str, dt.date | None, bool, dict]] = []
    if spec.shape == "info":
        found.append((spec.variable, None, True, {"rows": float(len(rows))}))
    elif spec.shape in ("row", "rows"):
        for r in rows:
            if spec.reference_only_col:
                ref = not bool(r[spec.reference_only_col])
            elif spec.fired is not None and not r[spec.fired]:
                continue
            else:
                ref = spec.reference_only
            stats = {c: _as_float(r[c]) for c in numeric if c != spec.fired and r[c] is not None}
            var = str(r[spec.variable_col]) if spec.variable_col else spec.variable
            month = r[spec.month_col] if spec.month_col else None
            found.append((var, month, ref, stats))
    elif spec.shape == "group":
        values = [c for c in numeric if c not in booleans and c != spec.variable_col]
        groups: dict[str, list] = {}
        for r in rows:
            groups.setdefault(str(r[spec.variable_col]), []).append(r)
        for var, members in groups.items():
            if spec.fired is not None and not any(m[spec.fired] for m in members):
                continue
            stats = {"group_rows": float(len(members))}
            for c in values:
                present = [m[c] for m in members if m[c] is not None]
                if present:
                    stats[c] = float(max(present))
            found.append((var, None, spec.reference_only, stats))
    else:
        raise ValueError(f"unknown finding shape {spec.shape!r}")
    return _as_findings(spec, found, product, run_date)


def _as_findings(spec: CheckSpec, found: list, product: str, run_date: dt.date) -> list[tuple]:
    tags = list(spec.parameters)
    return [(product, spec.check_id, var, month, spec.impact, tags, tags, spec.section, ref,
             _message(spec.description or spec.check_id, stats), stats, run_date)
            for var, month, ref, stats in found]


def empty_findings(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], FINDINGS_SCHEMA)


# --- external findings: attestations ------------------------------------------------

# Sign-off questions, the check each unconfirmed answer raises, its variable and tags.
ATTESTATION_QUESTIONS = (
    ("default_definition", "SA0", "sc_orig", ("Score_Alignment", "PD")),
    ("data_quality", "DQ_ATT", "ALL", ("Data",)),
)


# Characters trimmed from both ends of an answer: all white space of Unicode (spaces, tabs, line breaks).
ANSWER_SPACE = r"\p{IsWhite_Space}"


def confirms(answer: Column) -> Column:
    """True where an answer, trimmed of surrounding white space and ignoring case, is 'yes'; null is false."""
    trimmed = F.regexp_replace(answer, f"^{ANSWER_SPACE}+|{ANSWER_SPACE}+$", "")
    return F.coalesce(F.lower(trimmed) == "yes", F.lit(False))


def attestation_findings(attestations: DataFrame, products: DataFrame) -> DataFrame:
    """A High finding per product and question that no owner confirmed with 'yes'.

    An answer confirms when, trimmed of leading and trailing whitespace (a
    non-breaking space included) and ignoring case, it equals 'yes'.  Repeated rows change nothing; attestations for
    unknown products are ignored (the anti join starts from the products).
    """
    questions = F.array(*[
        F.struct(F.lit(q).alias("question"), F.lit(c).alias("check_id"), F.lit(v).alias("variable"),
                 F.array(*[F.lit(t) for t in tags]).alias("parameters"))
        for q, c, v, tags in ATTESTATION_QUESTIONS])
    grid = products.select("product_code", F.explode(questions).alias("q")).select("product_code", "q.*")
    confirmed = (attestations.filter(confirms(F.col("answer")))
                 .select("product_code", "question").distinct())
    open_items = grid.join(F.broadcast(confirmed), ["product_code", "question"], "left_anti")
    return open_items.select("product_code", "check_id", "variable", F.lit("High").alias("impact"),
                             F.col("parameters").cast("array<string>").alias("parameters"))


def latest_attestations(attestations: DataFrame) -> DataFrame:
    """The latest answer per product and question, and whether any answer confirmed.

    Latest is by ``answered_at``, then the higher attestation id, then the answer
    text; answers without a time count as older than any timed answer.  A
    finding is closed by any confirming answer (see ``attestation_findings``), so
    ``any_confirmed`` next to the latest answer shows when a later answer has
    withdrawn an earlier sign-off.  One aggregate with a map-side partial max.
    """
    latest = attestations.groupBy("product_code", "question").agg(
        F.max(F.struct("answered_at", "attestation_id", "answer")).alias("_latest"),
        F.count(F.lit(1)).alias("answers"),
        F.max(confirms(F.col("answer"))).alias("any_confirmed"))
    return latest.select(
        "product_code", "question", "_latest.attestation_id", "_latest.answer", "_latest.answered_at",
        confirms(F.col("_latest.answer")).alias("confirmed"),
        "any_confirmed", "answers")


def attestations_as_findings(open_items: DataFrame, product: str, run_date: dt.date) -> DataFrame:
    """Attestation rows of one product in the findings schema."""
    rows = open_items.filter(F.col("product_code") == product)
    stats = F.create_map().cast("map<string,double>")
    message = F.when(F.col("check_id") == "SA0",
                     F.lit("Scorecard default definition not confirmed by the model owner")) \
        .otherwise(F.lit("Data quality not attested by the data owner"))
    return rows.select(
        F.col("product_code").alias("product"), "check_id", "variable", F.lit(None).cast("date").alias("month"),
        "impact", "parameters", F.col("parameters").alias("downstream"), F.lit("attestation").alias("section"),
        F.lit(False).alias("reference_only"), message.alias("message"), stats.alias("stats"),
        F.lit(run_date).cast("date").alias("run_date")).select(*FINDINGS_SCHEMA.fieldNames())


# --- tags, names and order ----------------------------------------------------------

def dictionary_frame(spark: SparkSession, dictionary: dict[str, Variable]) -> DataFrame:
    """The variable dictionary as a small DataFrame (variable, display_name, downstream)."""
    rows = [(v.name, v.display_name, list(v.downstream)) for v in dictionary.values()]
    return spark.createDataFrame(rows, "variable string, display_name string, dict_downstream array<string>")


def tag_downstream(findings: DataFrame, dictionary: DataFrame, tags: str = "parameters",
                   out: str = "downstream") -> DataFrame:
    """``out`` = ``tags`` followed by the variable's dictionary tags, each kept at its first occurrence."""
    dict_tags = dictionary.select("variable", "dict_downstream")
    joined = findings.join(F.broadcast(dict_tags), "variable", "left")
    merged = F.array_distinct(F.concat(F.col(tags), F.coalesce("dict_downstream", F.array().cast("array<string>"))))
    return joined.withColumn(out, merged).drop("dict_downstream")


def display_names(findings: DataFrame, dictionary: DataFrame, out: str = "display_variable") -> DataFrame:
    """``out`` = the dictionary display name of ``variable``, or the variable itself when it has none."""
    names = dictionary.select("variable", "display_name")
    return (findings.join(F.broadcast(names), "variable", "left")
            .withColumn(out, F.coalesce("display_name", "variable")).drop("display_name"))


def order_keys(check_id: Column) -> list[Column]:
    """Sort keys: section of the prefix, prefix, number, trend/heat-map entries after their check."""
    prefix = F.regexp_extract(check_id, r"^([A-Z]+)", 1)
    number = F.regexp_extract(check_id, r"^[A-Z]+(\d+)", 1).try_cast("int")
    section = F.coalesce(F.create_map(*[x for k, v in SECTION_ORDER.items() for x in (F.lit(k), F.lit(v))])[prefix],
                         F.lit(99))
    trailing = check_id.endswith("_HEATMAP") | check_id.endswith("_TREND")
    place = F.create_map(*[x for i, k in enumerate(SECTION_ORDER) for x in (F.lit(k), F.lit(i))])[prefix]
    return [section, F.coalesce(place, F.lit(len(SECTION_ORDER))), prefix, F.coalesce(number, F.lit(0)), trailing.cast("int")]


def order_findings(findings: DataFrame) -> DataFrame:
    """Findings with a ``position`` in report order (section, prefix, number, trend last, variable, month)."""
    keys = order_keys(F.col("check_id"))
    w = Window.partitionBy("product").orderBy(*keys, "check_id", "variable", F.col("month").asc_nulls_first())
    return findings.withColumn("position", F.row_number().over(w))


# --- issue tables ------------------------------------------------------------------

def issue_log(findings: DataFrame, impact: str | None = None, parameter: str | None = None,
              check: str | None = None) -> DataFrame:
    """Issues (non-informational findings) with tags joined as text, optionally filtered."""
    issues = findings.filter(~F.col("reference_only")).withColumn(
        "parameter", F.array_join("downstream", ", "))
    if impact is not None:
        issues = issues.filter(F.col("impact") == impact)
    if parameter is not None:
        issues = issues.filter(F.col("parameter") == parameter)
    if check is not None:
        issues = issues.filter(F.col("check_id") == check)
    return issues.select("product", "check_id", "variable", "month", "impact", "parameter", "message", "run_date")


def issue_summary(issues: DataFrame) -> DataFrame:
    """Issue counts by joined parameter text and impact, with a total row (parameter 'Total')."""
    agg = issues.rollup("parameter").agg(
        F.count_if(F.col("impact") == "High").alias("high"),
        F.count_if(F.col("impact") == "Medium").alias("medium"),
        F.count_if(F.col("impact") == "Low").alias("low"),
        F.count(F.lit(1)).alias("total"),
        F.grouping("parameter").alias("_total"))
    return agg.select(F.when(F.col("_total") == 1, F.lit("Total")).otherwise(F.col("parameter")).alias("parameter"),
                      "high", "medium", "low", "total")


def impact_totals(findings: DataFrame) -> DataFrame:
    """Headline counts of High, Medium and Low issues, and the number of informational findings."""
    issues = ~F.col("reference_only")
    return findings.agg(
        F.count_if(issues & (F.col("impact") == "High")).alias("high"),
        F.count_if(issues & (F.col("impact") == "Medium")).alias("medium"),
        F.count_if(issues & (F.col("impact") == "Low")).alias("low"),
        F.count_if(issues).alias("total"),
        F.count_if(F.col("reference_only")).alias("informational"))
