"""Build and merge fixed-size arrays using standard aggregate functions.

Unlike ``collect_list``, these use a fixed-width aggregation buffer. Spark can therefore run partial
aggregation within each task using codegen, and a group's state doesn't grow with its row count.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def aggregate_by_slot(agg_expr: str, slot_col: str, size: int) -> Column:
    """Aggregate into an array whose element n is SQL ``agg_expr`` over rows with ``slot_col`` n."""
    return _build_array_expr(f"{agg_expr} FILTER (WHERE {slot_col} = {{n}})", size)


def aggregate_elementwise(agg_func: str, array_col: str, size: int) -> Column:
    """Aggregate arrays element-wise using the SQL function ``agg_func``."""
    return _build_array_expr(f"{agg_func}({array_col}[{{n}}])", size)


def _build_array_expr(element_template: str, size: int) -> Column:
    return expr(
        f"array({', '.join(element_template.format(n=n) for n in range(size))})"
    )
