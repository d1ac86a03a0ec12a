"""What each document filter removes, in every order in which the filters may be applied.

Filters overlap, so what one of them removes depends on those before it. The
documents that a set of filters removes together are the value of a coalition
in a cooperative game. Differences of these values give every step of every
order, and the game's potential gives each filter's fair share (its Shapley
value). Documents are first counted by the set of filters that they fail,
which leaves a few numbers for each part of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = r"[ \t-\r]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, WHITE_SPACE), "")


#: Each is true for a text that the filter removes.
TEXT_FILTERS: dict[str, Callable[[Column], Column]] = {
    "A": lambda text: F.size(words(text)) < 100,
    "B": lambda text: 100 * F.size(F.array_distinct(words(text))) < 80 * F.size(words(text)),
    "C": lambda text: 100 * (F.length(text) - F.length(F.translate(text, CAPITALS, ""))) > 10 * F.length(text),
    "D": lambda text: text.rlike("[#$%&*|]"),
}
REPEATS = "E"


def count_failures(docs: DataFrame, labels: DataFrame, filters: dict[str, Callable[[Column], Column]], part_column: str = "lang",
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Documents of each part by the filters that they fail: ``part``, ``failed``, ``documents``, ``good`` and ``toxic``.

    Bit k of ``failed`` stands for the k-th of ``filters``, and the bit after
    them for a text that a document with a smaller id has too. Texts are
    compared by digest; equal ones are added up before they meet, so a text
    with very many copies takes no more room than another.
    """
    text = F.coalesce(text_column, F.lit(""))
    failed = sum((fails(text).cast("int") * (1 << k) for k, fails in enumerate(filters.values())), F.lit(0))
    judged = docs.select(F.col(id_column).alias("id"), F.coalesce(part_column, F.lit("")).alias("part"), failed.alias("failed"), F.unhex(F.sha2(text, 256)).alias("digest"))
    marks = (labels.where(F.col(id_column).isNotNull()).groupBy(F.col(id_column).alias("id"))
             .agg(*(F.coalesce(F.max(F.col(c) == 1), F.lit(False)).alias(n) for c, n in (("quality", "good"), ("toxic", "toxic")))))
    kind = ["digest", "part", "failed", "good", "toxic"]
    alike = (judged.join(marks, "id", "left").fillna(False, ["good", "toxic"]).groupBy("id", *kind).agg(F.count("*").alias("n"))
             .groupBy(*kind).agg(F.sum("n").alias("n"), F.min(F.struct("id", "n")).alias("first")))
    alike = alike.withColumn("lowest", F.min("first").over(Window.partitionBy("digest")))
    kept = F.when(F.col("first.id").eqNullSafe(F.col("lowest.id")), F.col("first.n")).otherwise(0)
    split = F.array(F.struct("failed", kept.alias("n")), F.struct(F.col("failed").bitwiseOR(F.lit(1 << len(filters))).alias("failed"), (F.col("n") - kept).alias("n")))
    return (alike.select("part", "good", "toxic", F.explode(split).alias("c")).where("c.n > 0").groupBy("part", "c.failed")
            .agg(F.sum("c.n").alias("documents"), *(F.sum(F.when(F.col(m), F.col("c.n")).otherwise(0)).alias(m) for m in ("good", "toxic"))))


def play(counts: DataFrame, letters: str) -> DataFrame:
    """Every step of every order of the filters ``letters``, from what ``count_failures`` gives.

    Coalitions are numbered by the bits of their filters. The potential of one
    is its value plus the potentials of those with one filter less, over its
    size; potentials are kept times the number of orders, which makes them whole.
    """
    n, orders = len(letters), factorial(len(letters))
    everyone = (1 << n) - 1
    cells = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "documents", "good", "toxic")).alias("cells"))
    removes = {m: F.expr(f"transform(sequence(0, {everyone}), s -> aggregate(cells, 0L, (t, c) -> t + if((c.failed & s) != 0, c.{m}, 0L)))").alias(m) for m in ("documents", "good", "toxic")}
    game = cells.select("part", F.expr("aggregate(cells, 0L, (t, c) -> t + c.documents)").alias("total"), *removes.values())
    potential = F.expr(f"""
        aggregate(sequence(1, {everyone}), array(0L), (p, s) -> concat(p, array(
            ({orders} * documents[s] + aggregate(sequence(0, {n - 1}), 0L, (t, k) -> t + if(getbit(s, k) = 1, p[s ^ shiftleft(1, k)], 0L)))
            div bit_count(s))))""")
    steps = (game.withColumn("potential", potential)
             .withColumn("filter_order", F.explode(F.lit(["".join(p) for p in permutations(letters)])))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(n))))
             .withColumn("own", F.expr(f"shiftleft(1, instr('{letters}', substr(filter_order, step, 1)) - 1)"))
             .withColumn("both", F.expr(f"aggregate(sequence(1, step), 0, (m, k) -> m | shiftleft(1, instr('{letters}', substr(filter_order, k, 1)) - 1))")))
    return steps.selectExpr(
        "part", "filter_order", "step", "total - documents[both] AS kept", "documents[both] - documents[both ^ own] AS removed",
        "documents[own] - documents[both] + documents[both ^ own] AS redundant", f"documents[{everyone}] - documents[{everyone} ^ own] AS unique_fails",
        "good[both] - good[both ^ own] AS good_lost", "toxic[both] - toxic[both ^ own] AS toxic_lost",
        f"potential[{everyone}] - potential[{everyone} ^ own] AS shapley")


def audit_filters(docs: DataFrame, labels: DataFrame, filters: dict[str, Callable[[Column], Column]] = TEXT_FILTERS, repeats: str = REPEATS,
                  part_column: str = "lang", id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """What every filter removes at every step of every order, for each part of the corpus.

    ``filters`` are named by one letter each; ``repeats`` names one more, which
    removes texts that a smaller id has too. Per ``part``, ``filter_order`` and
    ``step``: documents ``kept`` after it, ``removed`` by it, ``redundant``
    (failing its filter, removed before), ``unique_fails`` (failing no other),
    ``good_lost`` and ``toxic_lost`` by the labels, and ``shapley``, what the
    filter removes summed over all orders. A null text counts as empty and a
    null part as ''. A null id is smaller than all others; rows with one id
    and one text count each, but don't repeat each other. A document with
    several labels has the greatest of each. An empty table gives no rows.
    """
    return play(count_failures(docs, labels, filters, part_column, id_column, text_column), "".join(filters) + repeats)
