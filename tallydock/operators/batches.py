"""Split ordered groups into consecutive fixed-size batches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.operators.ordered_groups import OrderedGroups


def split_into_batches(
    groups: OrderedGroups, item: Column, batch_size: int
) -> DataFrame:
    """Return one row per batch with the group's keys, a 0-based ``batch_no`` and the ordered ``items``.

    Only a group's last batch can be partial. No array longer than ``batch_size`` is ever built.
    """
    if batch_size < 1:
        raise ValueError("a batch must hold at least one item")
    sorted_items = F.sort_array(
        F.collect_list(F.struct("_position", item.alias("item")))
    )
    return (
        groups.with_position("_position")
        .rows()
        .groupBy(
            *groups.keys,
            F.expr(f"int((_position - 1) DIV {batch_size})").alias("batch_no"),
        )
        .agg(sorted_items["item"].alias("items"))
    )
