"""Finding the volume route that a misspelt damage route probably means.

Names within two edits share a form in which up to two characters are left out
of each.  An equi-join on such forms therefore finds every close pair, and no
names are compared that do not almost agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Edits that two names may be apart.
MAX_EDITS = 2


def _one_less(name: Column) -> Column:
    """The name without each of its characters in turn."""
    places = F.sequence(F.lit(1), F.greatest(F.char_length(name), F.lit(1)))
    return F.transform(places, lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.char_length(name))))


def shortened_forms(name: Column) -> Column:
    """Digests of the name and its forms with one and two characters left out.

    Their number grows with the square of the name's length.
    """
    once = _one_less(name)
    forms = F.concat(F.array(name), once, F.flatten(F.transform(once, _one_less)))
    return F.array_distinct(F.transform(forms, lambda form: F.xxhash64(form)))


def near_names(names: DataFrame, others: DataFrame) -> DataFrame:
    """Pairs ``(name, other, edits)`` of distinct names at most two edits apart.

    An edit inserts, deletes or replaces one character.  Both frames have one
    column, ``name`` and ``other``.
    """
    forms = lambda df, c: df.distinct().select(c, F.explode(shortened_forms(F.col(c))).alias("form"))
    pairs = forms(names, "name").join(forms(others, "other").hint("merge"), "form").select("name", "other").distinct()
    edits = F.levenshtein("name", "other", MAX_EDITS)
    return pairs.withColumn("edits", edits).where(F.col("edits") >= 0)


def likely_routes(damage: DataFrame, volume: DataFrame) -> DataFrame:
    """The nearest volume route of the same day and province for each damage row.

    ``damage`` are summary rows that found no volume, ``volume`` route-days that
    found no damage.  Ties go to the lowest route.  Damage rows with a null center
    or without a route at most two edits away are left out.
    """
    damage = damage.where(F.col("center").isNotNull())
    pairs = near_names(damage.select(F.col("route").alias("name")), volume.select(F.col("route").alias("other")))
    offered = volume.select("biz_date", "province", F.col("route").alias("other"), "volume")
    keys = ["biz_date", "province", "center", "route"]
    # All three grow with the input, so none is sent whole to every task.
    near = damage.join(pairs.withColumnRenamed("name", "route").hint("merge"), "route")
    found = near.join(offered.hint("merge"), ["biz_date", "province", "other"])
    nearest = F.min(F.struct("edits", "other", "volume")).alias("n")
    return found.groupBy(*keys, "damaged").agg(nearest).select(
        *keys, F.col("n.other").alias("likely_route"), F.col("n.edits").alias("edits"), F.col("n.volume").alias("volume"), "damaged"
    )
