"""Place names that differ by a single character."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crimescope.functions.text import canonical_text


def location_name_variants(street: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Pairs of different names of one district that inserting, deleting or
    replacing one character turns into each other, with the rows of each name.

    Each name leaves out one character at a time. Two names of equal length
    that agree without the same character differ by a replacement; a name that
    equals a longer one without a character differs by an insertion. So names
    only meet names they pair with, but for equal hashes, which an edit
    distance then tells apart. Case and surplus white space do not matter.
    """
    named = street.select("districtName", "location").unionByName(outcomes.select("districtName", "location"))
    names = (
        named.groupBy("districtName", "location").agg(F.count(F.lit(1)).alias("n"))
        .select("districtName", canonical_text(F.col("location")).alias("name"), "n").where("name <> ''")
        .groupBy("districtName", "name").agg(F.sum("n").alias("n"))
    )
    without = names.select(
        "districtName", "name", "n", F.char_length("name").alias("length"),
        F.posexplode(F.expr("transform(sequence(1, char_length(name)), i -> xxhash64(substring(name, 1, i - 1) || substring(name, i + 1)))")).alias("place", "rest"),
    )
    other = lambda df: df.withColumnsRenamed({"name": "name2", "n": "n2"})
    key = ["districtName", "rest", "place", "length"]
    replaced = without.join(other(without), key).where("name < name2")
    whole = names.select("districtName", F.xxhash64("name").alias("rest"), (F.char_length("name") + 1).alias("length"), "name", "n")
    longer = without.join(other(whole), ["districtName", "rest", "length"])
    columns = ["districtName", "name", "name2", "n", "n2"]
    pairs = replaced.select(*columns).unionByName(longer.select(*columns)).where(F.levenshtein("name", "name2", 1) == 1)
    first = F.col("name") < F.col("name2")
    pick = lambda a, b: F.when(first, F.col(a)).otherwise(F.col(b))
    return pairs.select(
        "districtName", pick("name", "name2").alias("nameA"), pick("name2", "name").alias("nameB"),
        pick("n", "n2").alias("rowsA"), pick("n2", "n").alias("rowsB"),
    ).distinct()
