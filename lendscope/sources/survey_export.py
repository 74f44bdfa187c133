"""Parsing the legacy survey CSV export, one stored line per row.

The export's header names the loan key before the submission time, but every
data line carries them the other way round; fields are read in their true
order. A record is comma-separated; a field may be wrapped in double quotes,
inside which a doubled quote stands for one quote. The whole line must match
that grammar, so an unclosed quote or a stray quote is rejected rather than
guessed at. Records with 13 fields lack the last one, the preferred channel.
Everything is built from Spark's regular-expression functions on whole lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.schemas import SURVEY_ANSWER_FIELDS

# Field order on every data line of the export (third and fourth exchanged
# against the header).
EXPORT_FIELD_ORDER = (
    "submission_id", "respondent_id", "submitted_at", "loan_id", "nps_score", "main_reason",
    "improvement_suggestion", "happy_with_device", "happy_with_service", "payment_delay",
    "support_difficulty", "battery_issue", "uses_moapp", "preferred_channel",
)

_FIELD = r'(?:"(?:[^"]|"")*+"|[^",]*+)'
CSV_LINE = rf"^{_FIELD}(?:,{_FIELD})*+\z"
# Every field follows a comma once the line is given one in front.
CSV_FIELD = rf",({_FIELD})"
INTEGER = r"^-?[0-9]+\z"

PARSED_COLUMNS = ("file_name", "line_no", *SURVEY_ANSWER_FIELDS)


def field_value(token: Column) -> Column:
    """A raw CSV token as text: quotes removed, doubled quotes halved, empty as NULL."""
    inner = F.regexp_replace(F.regexp_extract(token, r'(?s)^"(.*)"\z', 1), '""', '"')
    value = F.when(token.startswith('"'), inner).otherwise(token)
    return F.when(value == "", F.lit(None).cast("string")).otherwise(value)


def parse_export_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed survey rows, quarantined lines with a reason) from (file_name, line_no, line)."""
    data = lines.filter(F.col("line_no") != 1)
    well_formed = F.col("line").rlike(CSV_LINE)
    checked = data.select(
        "file_name", "line_no", "line", well_formed.alias("_ok"),
        F.when(well_formed, F.regexp_extract_all(
            F.concat(F.lit(","), "line"), F.lit(CSV_FIELD), 1)).alias("_tok"))
    n = F.size("_tok")
    score = field_value(F.col("_tok")[4])
    score_ok = score.isNull() | (score.rlike(INTEGER) & score.try_cast("int").isNotNull())
    reason = (F.when(~F.col("_ok"), "malformed_quotes")
              .when(~n.isin(13, 14), "field_count")
              .when(~score_ok, "non_integer_score"))
    classified = checked.withColumn("reason", reason)
    rejected = classified.filter(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason")
    good = classified.filter(F.col("reason").isNull())
    values = {}
    for i, name in enumerate(EXPORT_FIELD_ORDER):
        token = F.col("_tok")[i] if i < 13 else F.when(n == 14, F.col("_tok")[i])
        values[name] = field_value(token)
    values["nps_score"] = values["nps_score"].cast("int")
    parsed = good.select("file_name", "line_no",
                         *[values[name].alias(name) for name in SURVEY_ANSWER_FIELDS])
    return parsed, rejected


def load_survey_export(lines: DataFrame, output_path: str, quarantine_path: str) -> DataFrame:
    """Parse the export, store parsed rows and rejected lines, and return the parsed table."""
    parsed, rejected = parse_export_lines(lines)
    rejected.write.mode("overwrite").parquet(quarantine_path)
    parsed.write.mode("overwrite").parquet(output_path)
    return lines.sparkSession.read.parquet(output_path).select(*PARSED_COLUMNS)
