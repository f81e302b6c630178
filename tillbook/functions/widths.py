"""String column width checks with ``VARCHAR(n)`` semantics, measured in code points."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.schemas import TEXT_WIDTHS


def overlong_column(df: DataFrame) -> Column:
    """Return the name of the first column that exceeds its width, ignoring trailing spaces."""
    violations = [
        F.when(F.length(F.rtrim(name)) > TEXT_WIDTHS[name], name)
        for name in df.columns
        if name in TEXT_WIDTHS
    ]
    return F.coalesce(*violations, F.lit(None).cast("string"))


def enforce_column_widths(df: DataFrame) -> DataFrame:
    """Trim trailing spaces beyond each column's width. Any other overflow raises an error."""
    violation = overlong_column(df)
    error = F.raise_error(
        F.concat(F.lit("A text is too long for the column "), violation)
    )
    truncated_columns = {
        name: F.when(
            violation.isNull(), F.left(name, F.lit(TEXT_WIDTHS[name]))
        ).otherwise(error)
        for name in df.columns
        if name in TEXT_WIDTHS
    }
    return df.withColumns(truncated_columns)
