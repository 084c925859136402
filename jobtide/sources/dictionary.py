"""Reader for the hand-edited skill dictionary, a CSV file with a header and one record per line."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    translate,
)

from jobtide.functions.text import null_if_empty
from jobtide.schemas import DICTIONARY
from jobtide.settings import SettingError

# A valid line has exactly one field per column, each fully quoted or containing no quotes. Spark's
# CSV parser tolerates stray quotes, so it would load a typo as a skill.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^",]*+)'
_VALID_LINE_PATTERN = rf"\A{','.join(_FIELD_PATTERN for _ in DICTIONARY)}\z"


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a single UTF-8 dictionary file, with 1-based line numbers.

    A file without the expected header is rejected, so the wrong file cannot replace the dictionary.
    """
    lines = (
        spark.read.text(path, wholetext=True)
        .select(posexplode(split("value", "\n")).alias("at", "line_text"))
        .select((col("at") + 1).cast("long").alias("line_no"), "line_text")
    )
    header = ",".join(DICTIONARY.names)
    first_lines = lines.filter(col("line_no") == 1).select(
        translate("line_text", '\N{BYTE ORDER MARK}"\r', "")
    )
    if first_lines.take(2) != [(header,)]:
        raise SettingError(
            f"{path} is not one CSV file that begins with the line {header}"
        )
    return lines


def parse_dictionary(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the parsed dictionary rows and the unmodified malformed lines.

    The first line is the header, and empty lines are skipped. Empty fields become null. Nothing is
    trimmed or deduplicated.
    """
    record = regexp_replace("line_text", r"\r\z", "")
    body = lines.filter(
        (col("line_no") > lines.agg(F.min("line_no")).scalar()) & (record != "")
    )
    is_valid = record.rlike(_VALID_LINE_PATTERN)
    fields = [
        _unquote(regexp_extract(record, _VALID_LINE_PATTERN, group_index)).alias(name)
        for group_index, name in enumerate(DICTIONARY.names, start=1)
    ]
    return body.filter(is_valid).select(*fields).to(DICTIONARY), body.filter(~is_valid)


def load_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Load the valid rows of a dictionary file."""
    valid_df, _ = parse_dictionary(read_csv_lines(spark, path))
    return valid_df


def _unquote(field: Column) -> Column:
    unquoted = regexp_replace(field, r'\A"|"\z', "")
    return null_if_empty(replace(unquoted, lit('""'), lit('"')))
