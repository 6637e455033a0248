"""Compare all members of a group with each other, however large the group is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Members of one block; a task holds two blocks at most.
BLOCK_ROWS = 1000


def deal_out(members: DataFrame, group: str, member: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Copy members to pairs of blocks, so that any two of a group meet in some pair.

    Adds ``meeting`` (long) and returns the rows partitioned and sorted by it.
    A group of up to ``block_rows`` members is one meeting.  A larger one is
    cut into blocks by a hash, and every two of its blocks are a meeting, so no
    task ever holds a large group.
    """
    sizes = members.groupBy(group).agg(F.ceil(F.count("*") / block_rows).cast("int").alias("n_blocks"))
    own = F.pmod(F.xxhash64(member), F.col("n_blocks"))
    other = F.explode(F.expr("sequence(0, greatest(n_blocks - 2, 0))"))
    met = (members.join(sizes, group)
           .withColumn("own", own).withColumn("other", other)
           .withColumn("other", F.when(F.col("n_blocks") == 1, 0).otherwise(F.col("other") + (F.col("other") >= F.col("own")).cast("int")))
           .withColumn("meeting", F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other")))
           .drop("own", "other", "n_blocks"))
    return met.repartition("meeting").sortWithinPartitions("meeting")


def meet_with_first(members: DataFrame, group: str, member: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Deal members to blocks of their group, and the one whose id is the group's to all of these.

    Adds ``meetings`` (array of long), for ``gather``.  Each other member is in
    one block only, so rows hardly become more, however large a group is.
    """
    sizes = members.groupBy(group).agg(_blocks(F.count("*"), block_rows).alias("n_blocks"))
    own = F.array(F.pmod(F.xxhash64(member), F.col("n_blocks")))
    everywhere = F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)
    places = F.when(F.col(group) == F.col(member), everywhere).otherwise(own)
    return (members.join(sizes, group)
            .withColumn("meetings", F.transform(places, lambda block: F.xxhash64(group, block))).drop("n_blocks"))


def meet_other_parts(members: DataFrame, group: str, part: str, member: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Deal members to pairs of blocks, so that any two of a group in different parts meet.

    Adds ``meetings`` (array of long), for ``gather``.  Members of a group's
    largest part needn't meet each other: they have one meeting for each block of
    the others.  Groups of one part are left out.
    """
    parts = members.groupBy(group, part).agg(F.count("*").alias("n"))
    sizes = (parts.groupBy(group).agg(F.max(F.struct("n", part)).alias("most"), F.sum("n").alias("n")).where("n > most.n")
             .select(group, F.col(f"most.{part}").alias("largest"), _blocks(F.col("most.n"), block_rows).alias("inner"),
                     _blocks(F.col("n") - F.col("most.n"), block_rows).alias("outer")))
    # The others' blocks come first; each pair has one of these at least.
    place, inside = F.xxhash64(member), F.col(part) == F.col("largest")
    own = F.when(inside, F.col("outer") + F.pmod(place, F.col("inner"))).otherwise(F.pmod(place, F.col("outer")))
    last = F.when(inside, F.col("outer")).otherwise(F.col("outer") + F.col("inner")) - 1
    others = F.filter(F.sequence(F.lit(0).cast("long"), last), lambda block: block != F.col("own"))
    return (members.join(sizes, group).withColumn("own", own)
            .withColumn("meetings", F.transform(others, lambda block: F.xxhash64(group, F.least("own", block), F.greatest("own", block))))
            .drop("own", "largest", "inner", "outer"))


def gather(dealt: DataFrame) -> DataFrame:
    """Copy rows to each of their ``meetings``, partitioned and sorted by ``meeting``."""
    met = dealt.withColumn("meeting", F.explode("meetings")).drop("meetings")
    return met.repartition("meeting").sortWithinPartitions("meeting")


def _blocks(n: Column, block_rows: int) -> Column:
    return F.ceil(n / block_rows).cast("long")
