"""Column name and data type helpers. The ``__`` prefix is reserved for internal columns."""

from collections import Counter
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    CharType,
    DataType,
    DateType,
    DayTimeIntervalType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from rowmark.errors import SchemaError

Names = str | Sequence[str]

TYPE_FAMILIES = {
    "integer": (IntegralType,),
    "float": (FloatType, DoubleType),
    "decimal": (DecimalType,),
    "boolean": (BooleanType,),
    "string": (StringType, CharType, VarcharType),
    "timestamp": (TimestampType, TimestampNTZType),
    "date": (DateType,),
    "duration": (DayTimeIntervalType,),
    "binary": (BinaryType,),
    "nested": (ArrayType, MapType, StructType),
}
VARIABLE_LENGTH_FAMILIES = ("string", "binary", "nested", "other")

# NumPy and pandas dtype names mapped to their Spark equivalents.
_TYPE_NAMES = {
    "int8": "tinyint",
    "int16": "smallint",
    "int32": "int",
    "int64": "bigint",
    "float32": "float",
    "float64": "double",
    "bool": "boolean",
    "str": "string",
    "object": "string",
}

# Decimal precision required by each integer type.
_INTEGER_DIGITS = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}
_MAX_DECIMAL_DIGITS = 38


def as_list(names: Names | None) -> list[str]:
    """Normalize a single name, a sequence of names or None to a list."""
    if names is None:
        return []
    return [names] if isinstance(names, str) else list(names)


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier so dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Names) -> list[str]:
    return [quote_identifier(name) for name in as_list(names)]


def col(name: str) -> Column:
    """Reference a column by its literal name, escaping any special characters."""
    return F.expr(quote_identifier(name))


def other_columns(df: DataFrame, names: Names) -> list[str]:
    """Return the columns of ``df`` that are not in ``names``, in schema order."""
    excluded = set(as_list(names))
    return [name for name in df.columns if name not in excluded]


def require_columns(df: DataFrame, names: Names) -> None:
    """Raise ``SchemaError`` if a column is missing. Unlike Spark, this check is case-sensitive."""
    missing = [name for name in as_list(names) if name not in df.columns]
    if missing:
        raise SchemaError(f"no column {missing} among {df.columns}")


def require_schema(df: DataFrame, expected_fields: Iterable[StructField]) -> None:
    """Raise ``SchemaError`` if an expected field is missing or has a different type."""
    for field in expected_fields:
        actual = get_column_type(df, field.name).simpleString()
        expected = field.dataType.simpleString()
        if actual != expected:
            raise SchemaError(f"column {field.name!r} must be {expected}, not {actual}")


def require_distinct_names(names: Iterable[str]) -> None:
    """Raise ``SchemaError`` on duplicate output column names, ignoring case as Spark does."""
    duplicates = [
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    ]
    if duplicates:
        raise SchemaError(
            f"the result would hold more than one column named {duplicates}"
        )


def get_column_type(df: DataFrame, name: str) -> DataType:
    require_columns(df, name)
    return df.schema[name].dataType


def as_type(dtype: DataType | str) -> DataType:
    """Resolve a type or schema from a ``DataType``, a DDL string or an alias such as 'int8'."""
    if isinstance(dtype, str):
        return DataType.fromDDL(_TYPE_NAMES.get(dtype.lower(), dtype))
    return dtype


def type_family(dtype: DataType) -> str:
    """Return the ``TYPE_FAMILIES`` key for ``dtype``, or 'other' if none matches."""
    families = (
        name for name, types in TYPE_FAMILIES.items() if isinstance(dtype, types)
    )
    return next(families, "other")


def get_columns_by_type(df: DataFrame, families: Collection[str]) -> list[str]:
    """Return the columns whose type belongs to one of ``families``, in schema order."""
    return [
        field.name for field in df.schema if type_family(field.dataType) in families
    ]


def common_type(dtypes: Iterable[DataType]) -> DataType:
    """Return the common supertype of ``dtypes``.

    Numeric types are widened, dates are promoted to timestamps, and naive timestamps to
    timezone-aware ones. Any other combination falls back to string.
    """
    types_by_name = {t.simpleString(): t for t in dtypes if not isinstance(t, NullType)}
    types = list(types_by_name.values())
    if len(types) <= 1:
        return types[0] if types else NullType()
    families = set(map(type_family, types))
    if families == {"integer"}:
        return max(types, key=_INTEGER_DIGITS.get)
    if families <= {"integer", "decimal"}:
        scale = max(getattr(t, "scale", 0) for t in types)
        precision = scale + max(
            _INTEGER_DIGITS.get(t) or t.precision - t.scale for t in types
        )
        if precision <= _MAX_DECIMAL_DIGITS:
            return DecimalType(precision, scale)
    if families <= {"integer", "decimal", "float"}:
        return DoubleType()
    if families <= {"date", "timestamp"}:
        return TimestampType() if "timestamp" in types_by_name else TimestampNTZType()
    return StringType()


def cast_sql(sql: str, source: DataType, target: DataType) -> str:
    """Build a SQL cast to a ``common_type``. Dates and naive timestamps are interpreted as UTC."""
    if target == TimestampType() and source in (DateType(), TimestampNTZType()):
        return f"timestamp(string(CAST({sql} AS TIMESTAMP_NTZ)) || 'Z')"
    is_same_type = source.simpleString() == target.simpleString()
    return sql if is_same_type else f"CAST({sql} AS {target.simpleString()})"
