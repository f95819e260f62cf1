"""CSV I/O for the modelling frame: schema-enforced reads of clean files and line-level validation of raw extracts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from txnrisk.functions.columns import first_match
from txnrisk.sources.schemas import DOUBLE, MODELLING_FRAME
from txnrisk.sources.storage import make_dir, glob_paths

GOOD, BAD, SKIPPED = "good", "bad", "skipped"

# Credit limits exported from the warehouse can include cents, so read `credit_limit` as a double.
FILE_SCHEMA = StructType(
    [
        StructField(f.name, DOUBLE if f.name == "credit_limit" else f.dataType)
        for f in MODELLING_FRAME.schema
    ]
)

_HAS_LINE_BREAKS = "_line_breaks_in_fields"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_HEADER_PATTERN = r'\A(?:transaction_id|"transaction_id")(?:,|\z)'
_NUMBER_PATTERN = r"\A[+-]?(?=\.?\d)(\d*+)(?:\.(\d*+))?(?:[eE]([+-]?\d++))?\z"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with a header, preserving whitespace and quoting empty strings to distinguish them from null."""
    df.write.csv(
        path,
        mode="overwrite",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_frame_csv(df: DataFrame, path: str) -> None:
    """Write a modelling frame, with timestamps as `yyyy-MM-dd HH:mm:ss` plus fractional seconds when non-zero.

    If any field contains a line break, add a marker directory so that `read_frame_csv` enables multiline parsing.
    """
    write_csv(
        df.withColumn(
            "transaction_timestamp", F.col("transaction_timestamp").cast("string")
        ),
        path,
    )
    combined_text = F.concat_ws(
        "", *(name for name, dtype in df.dtypes if dtype == "string")
    )
    if not df.filter(
        combined_text.contains("\n") | combined_text.contains("\r")
    ).isEmpty():
        make_dir(df.sparkSession, f"{path}/{_HAS_LINE_BREAKS}")


def read_frame_csv(
    spark: SparkSession, path: str, line_breaks_in_fields: bool = False
) -> DataFrame:
    """Read well-formed CSV files, failing on a header mismatch or a malformed record.

    Multiline parsing prevents Spark from splitting a large file across tasks, so it is enabled only on request or
    when the export has a line break marker.
    """
    return spark.read.options(
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
        escape='"',
        multiLine=line_breaks_in_fields
        or bool(glob_paths(spark, f"{path}/{_HAS_LINE_BREAKS}")),
        nullValue="\0",
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    ).csv(path, schema=FILE_SCHEMA)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse raw lines into typed modelling frame columns, adding an `outcome` and, for invalid lines, a `reason`.

    Spark's CSV parser silently repairs stray quotes and padded numbers. Malformed training data should be
    quarantined instead, so the lines are parsed with regular expressions.
    """
    schema = MODELLING_FRAME.schema
    record = F.col("record")
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),")
    )
    split_df = (
        lines.withColumn("record", F.regexp_replace("line_text", r"\r\z", ""))
        .withColumn("raw_fields", raw_fields)
        .withColumn("fields", F.transform("raw_fields", _unquote))
    )

    # Convert fields of the same type together so that each conversion appears only once in the query plan.
    indices = {
        dtype: [i for i, f in enumerate(schema) if f.dataType.typeName() == dtype]
        for dtype in _TYPE_CONVERTERS
    }
    converted_df = split_df.withColumns(
        {
            f"{dtype}_values": F.transform(
                F.array([F.get("fields", i) for i in indices[dtype]]), convert
            )
            for dtype, convert in _TYPE_CONVERTERS.items()
        }
    )
    typed_df = converted_df.withColumns(
        {
            schema[i].name: F.get(f"{dtype}_values", n)
            for dtype in indices
            for n, i in enumerate(indices[dtype])
        }
    )

    null_columns = F.array(
        [F.when(F.col(name).isNull(), name) for name in schema.names]
    )
    parse_failures = F.zip_with(
        "fields", null_columns, lambda text, name: F.when(text.isNotNull(), name)
    )
    invalid_columns = F.array_join(parse_failures, ", ")
    reason = first_match(
        [
            (F.array_join("raw_fields", ",") != record, "unclosed or stray quote"),
            (
                F.size("fields") != len(schema),
                F.format_string(
                    f"%d fields instead of {len(schema)}", F.size("fields")
                ),
            ),
            (invalid_columns != "", F.concat(F.lit("unreadable "), invalid_columns)),
            (F.col("transaction_id").isNull(), "no transaction_id"),
            (
                F.col("is_fraud").isNull() | ~F.col("is_fraud").isin(0, 1),
                "label is neither 0 nor 1",
            ),
        ]
    )
    is_skipped = (record == "") | record.rlike(_HEADER_PATTERN)
    outcome = first_match(
        [(is_skipped, SKIPPED), (F.col("reason").isNotNull(), BAD)], GOOD
    )
    validated_df = typed_df.withColumn(
        "reason", F.when(~is_skipped, reason)
    ).withColumn("outcome", outcome)
    return validated_df.select(*lines.columns, "outcome", "reason", *schema.names)


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(
        ~field.isin("", '""'), F.when(field.startswith('"'), unquoted).otherwise(field)
    )


def _parse_finite_number(text: Column) -> Column:
    number = text.try_cast("double")
    return F.when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


def _parse_integer(text: Column) -> Column:
    """Parse an integer, including `1.0` and `1e3`. Check the digits, since a cast would round away a tiny fraction."""
    integer_part, fraction, exponent = (
        F.regexp_extract(text, _NUMBER_PATTERN, group) for group in (1, 2, 3)
    )
    significant_digits = F.length(F.rtrim(F.concat(integer_part, fraction), F.lit("0")))
    is_integer = significant_digits <= F.length(integer_part) + F.coalesce(
        exponent.try_cast("double"), F.lit(0)
    )
    return first_match(
        [
            (text.rlike(r"\A[+-]?\d++\z"), text.try_cast("long")),
            (~text.rlike(_NUMBER_PATTERN), None),
            (significant_digits == 0, 0),
            (
                is_integer & (F.abs(text.try_cast("double")) < 1e19),
                text.try_cast("decimal(38,0)").try_cast("long"),
            ),
        ]
    )


_TYPE_CONVERTERS = {
    "string": lambda text: text,
    "double": _parse_finite_number,
    "long": _parse_integer,
    "integer": lambda text: _parse_integer(text).try_cast("int"),
    "date": lambda text: F.when(
        text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date")
    ),
    "timestamp_ntz": lambda text: F.when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    ),
}
