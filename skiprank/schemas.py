"""Column names, table schemas and schema validation shared by all jobs."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from skiprank.errors import InputError

STRING = StringType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
UTC_TIME = TimestampNTZType()

DOC_ID = "loinc_num"
TEXT_FIELDS = ("long_common_name", "component", "system", "property")
CODED_FIELDS = ("system", "property")
DOCUMENT_COLUMNS = (DOC_ID, *TEXT_FIELDS)

PREFERRED = "preferred_doc_id"
NOT_PREFERRED = "not_preferred_doc_id"
PREFERENCE_COLUMNS = ("query", PREFERRED, NOT_PREFERRED)

BASELINE_SCORE = "ranking_score_baseline"
SCORE = "ranking_score"


def count_column_name(field: str) -> str:
    return f"{field}_query_terms_count"


def similarity_column_name(field: str) -> str:
    return f"{field}_similarity"


def diff_name(feature: str) -> str:
    return f"{feature}_diff"


def quoted(name: str) -> str:
    """Quote a column name for Spark, since names taken from data may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def diff_column(feature: str) -> Column:
    return F.col(quoted(diff_name(feature)))


def build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


DOCUMENT_TYPES = dict.fromkeys(DOCUMENT_COLUMNS, STRING)
PREFERENCE_TYPES = dict.fromkeys(PREFERENCE_COLUMNS, STRING)
FEATURE_TYPES = {
    name: data_type
    for field in TEXT_FIELDS
    for name, data_type in (
        (count_column_name(field), LONG),
        (similarity_column_name(field), DOUBLE),
    )
} | {BASELINE_SCORE: DOUBLE}
FEATURES = tuple(FEATURE_TYPES)

CATALOG = build_schema(**DOCUMENT_TYPES)
REVISIONS = build_schema(
    revision_id=LONG, revised_at=UTC_TIME, withdrawn=BOOLEAN, **DOCUMENT_TYPES
)
SHEET_ROWS = build_schema(
    sheet_id=LONG,
    row_no=LONG,
    sheet_name=STRING,
    original=BOOLEAN,
    cells=ArrayType(STRING),
)
DELIVERED_FILES = build_schema(
    file_id=LONG, folder=STRING, file_name=STRING, modified_at=UTC_TIME, content=STRING
)
FEATURE_ROWS = build_schema(query=STRING, **DOCUMENT_TYPES, **FEATURE_TYPES)
PAIRS = build_schema(pair_id=LONG, **PREFERENCE_TYPES)
CLICK_LOG = build_schema(
    list_id=LONG,
    position=LONG,
    query=STRING,
    loinc_num=STRING,
    clicked=BOOLEAN,
    shown_at=UTC_TIME,
    logged_at=UTC_TIME,
)
VOCABULARY = build_schema(kind=STRING, term=STRING)
CODE_PHRASES = build_schema(field_name=STRING, code=STRING, phrase=STRING)
SEARCH_QUERIES = build_schema(query_id=LONG, query=STRING)
SCALER = build_schema(feature=STRING, ordinal=LONG, mean=DOUBLE, scale=DOUBLE)
MODEL = build_schema(
    feature=STRING, ordinal=LONG, mean=DOUBLE, scale=DOUBLE, weight=DOUBLE
)
NAMED_MODELS = StructType([StructField("model", STRING), *MODEL])


def require_columns(
    df: DataFrame, required_columns: Iterable[str], source_name: str
) -> None:
    """Raise ``InputError`` if ``df`` is missing any of the required columns."""
    actual_columns = set(df.columns)
    missing_columns = [name for name in required_columns if name not in actual_columns]
    if missing_columns:
        raise InputError(
            f"{source_name} lacks the column(s) {', '.join(missing_columns)}"
        )


def conform_to_schema(df: DataFrame, schema: StructType, source_name: str) -> DataFrame:
    """Select the schema's columns, widening compatible types.

    Raises ``InputError`` if a column is missing or has an incompatible type.
    """
    require_columns(df, schema.names, source_name)
    actual_schema = df.schema
    return df.select(
        *(
            _widen_column(actual_schema[field.name], field.dataType, source_name)
            for field in schema
        )
    )


def _widen_column(
    field: StructField, target_type: DataType, source_name: str
) -> Column | str:
    name, actual_type = field.name, field.dataType
    if actual_type.simpleString() == target_type.simpleString():
        return quoted(name)
    if target_type == UTC_TIME and isinstance(actual_type, TimestampType):
        # A plain cast would return local time in the session time zone instead of UTC.
        epoch = F.lit("1970-01-01").cast(UTC_TIME)
        return F.timestamp_add("MICROSECOND", F.unix_micros(name), epoch).alias(name)
    castable_type = {LONG: IntegralType, DOUBLE: NumericType}.get(target_type, NullType)
    if isinstance(actual_type, (castable_type, NullType)):
        return F.col(quoted(name)).cast(target_type)
    raise InputError(
        f"{source_name} has {name} as {actual_type.simpleString()}, but it must be {target_type.simpleString()}"
    )
