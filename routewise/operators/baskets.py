"""What customers buy together on one invoice."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routewise.sources.scratch import new_output_path


def products_bought_together(invoices: DataFrame, one_in: int) -> DataFrame:
    """Sets of two or more products that at least one in ``one_in`` baskets holds in full.

    A basket is the set of products delivered on one invoice. ``lift`` compares a set's share
    of all baskets with the product of its products' own shares: 1 means as often as by
    chance. Sets are found by parallel FP-growth, which never builds the pairs of a basket.
    """
    delivered = invoices.where("total_cases > 0 and product_code is not null")
    baskets = delivered.groupBy("invoice_no").agg(F.collect_set("product_code").alias("items")).select("items")
    # Several passes follow, so the baskets are kept in the shared folder.
    path = new_output_path(invoices.sparkSession, "baskets")
    baskets.write.parquet(path)
    baskets = invoices.sparkSession.read.schema(baskets.schema).parquet(path)
    total = baskets.count()
    # A little below the share, as rounding must not lose sets at the limit.
    found = FPGrowth(minSupport=(1 - 1e-9) / one_in).fit(baskets).freqItemsets.where(F.col("freq") * one_in >= total)
    single = found.where(F.size("items") == 1).select(F.col("items")[0].alias("product"), (F.col("freq") / total).alias("share"))
    sets = found.where(F.size("items") > 1).select(F.array_sort("items").alias("products"), F.col("freq").alias("baskets"))
    shares = sets.select("products", "baskets", F.explode("products").alias("product")).join(single, "product")
    return shares.groupBy("products", "baskets").agg((F.col("baskets") / total / F.product("share")).alias("lift"))
