"""Native Spark column expressions shared by several operators. None of them uses a Python UDF."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitize_text(column: str | Column) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark does not eliminate common subexpressions inside higher-order array functions.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def indices(count: Column) -> Column:
    """Return an array of the integers in [0, count), which is empty if `count` is 0."""
    return F.slice(F.sequence(F.lit(0), count), 1, count)


def prefix_sums(numbers: Column) -> Column:
    """Compute an array's prefix sums by recursive doubling, as appending would be quadratic."""

    def add_shifted(acc: Column, step: Column) -> Column:
        offset = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc, lambda x, i: x + F.coalesce(F.get(acc, i - offset), F.lit(0))
        )

    def scan(values: Column) -> Column:
        n_steps = F.ceil(F.log2(F.size(values) + 1)).cast("int")
        return F.aggregate(indices(n_steps), values, add_shifted)

    return let(numbers, scan)


def collect_matching(*cases: tuple[Column, str | Column]) -> Column:
    """Return an array with the value of each (condition, value) pair whose condition is true."""
    return F.array_compact(
        F.array(*(F.when(condition, value) for condition, value in cases))
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column, *names: str) -> DataFrame:
    """Add the named fields of a struct as top-level columns."""
    struct_col = unique_column_name(df, "fields")
    fields = {name: F.col(struct_col)[name] for name in names}
    return df.withColumn(struct_col, struct).withColumns(fields).drop(struct_col)
