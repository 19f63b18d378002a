"""Line deduplication over levelled, sorted runs of line hashes.

:class:`LineRuns` keeps the hashes of every line seen so far in sorted runs.
A batch of documents is merge-anti-joined with the runs; the keys that remain
are new and become a run of their own. When a level holds ``fan_out`` runs they
are compacted into one run of the next level, so a key is rewritten only a
logarithmic number of times. Only built-in column functions are used.

A line's key is the line without white space at its ends and with A-Z in lower
case. Keys of at least ``min_chars`` code points stay in the document with the
smallest id that holds them and go from all others; every other line stays.

Defined cases: a NULL or empty text is one empty line; a NULL id never owns a
line before any other id and keeps its own lines only where no other document
has them; rows that share an id count as one document; an empty table gives an
empty result. Result columns replace input columns of the same name.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm.expressions import let, lower_ascii, strip_blanks
from cumulus.session import work_folder

KEY = ["h1", "h2"]
LAST_ID = 2**63 - 1


class LineRuns:
    """Sorted runs of (line hash, owner) in ``folder``, by level.

    ``levels`` names the current runs; keep it to go on with later batches.
    """

    def __init__(self, spark: SparkSession, folder: str, fan_out: int = 4, levels: list[list[str]] | None = None):
        self.spark, self.folder, self.fan_out = spark, folder.rstrip("/"), fan_out
        self.levels = levels or []

    def _write(self, keys: DataFrame, level: int) -> None:
        path = f"{self.folder}/level-{level}-{uuid.uuid4().hex}"
        keys.sortWithinPartitions(*KEY).write.parquet(path)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)

    def owners(self) -> DataFrame | None:
        """Every key seen so far with the document that keeps it."""
        paths = [path for level in self.levels for path in level]
        return self.spark.read.schema("h1 long, h2 long, owner long").parquet(*paths) if paths else None

    def add(self, lines: DataFrame) -> None:
        """Take in a batch of (h1, h2, id) whose ids are above those of earlier batches."""
        new = lines.groupBy(*KEY).agg(F.min("id").alias("owner"))
        seen = self.owners()
        if seen is not None:
            new = new.join(seen.hint("merge"), KEY, "left_anti")
        self._write(new, 0)
        level = 0
        while len(self.levels[level]) >= self.fan_out:
            full, self.levels[level] = self.levels[level], []
            merged = self.spark.read.parquet(*full)
            self._write(merged.repartition(*KEY), level + 1)
            level += 1


def _line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """(id, text_hash, pos, h1, h2) of every line long enough to be compared."""
    lines = docs.select("id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    keys = lines.withColumn("key", lower_ascii(strip_blanks(F.col("line")))).where(F.char_length("key") >= min_chars)
    return keys.select("id", "text_hash", "pos", F.xxhash64(F.lit(1), "key").alias("h1"), F.xxhash64(F.lit(2), "key").alias("h2"))


def drop_repeated_lines(docs: DataFrame, id: str = "doc_id", text: str = "text", min_chars: int = 10,
                        batches: int = 4, folder: str | None = None) -> DataFrame:
    """Every row with its repeated lines removed from ``text``.

    Adds ``n_lines`` (before) and ``n_dropped``. The documents enter the runs
    in ``batches`` id ranges, so the smallest id always owns a line. What the
    shuffles carry per line is its hash and position; the texts themselves move
    once, to meet the positions of their dropped lines.
    """
    spark = docs.sparkSession
    folder = folder or work_folder(spark, "line-runs")
    safe = docs.select(F.coalesce(docs[id].cast("long"), F.lit(LAST_ID)).alias("id"),
                       F.coalesce(docs[text], F.lit("")).alias("text"))
    cuts = safe.agg(F.percentile_approx("id", [i / batches for i in range(1, batches)], 1000)).first()[0] or []
    batch = sum(((F.col("id") > cut).cast("int") for cut in sorted(set(cuts))), F.lit(0))
    _line_keys(safe, min_chars).withColumn("batch", batch).write.parquet(f"{folder}/keys")
    keys = spark.read.schema("id long, text_hash long, pos int, h1 long, h2 long, batch int").parquet(f"{folder}/keys")

    runs = LineRuns(spark, f"{folder}/runs")
    for number in range(len(set(cuts)) + 1):
        runs.add(keys.where(F.col("batch") == number))

    lost = keys.join(runs.owners(), KEY).where(F.col("owner") != F.col("id"))
    lost = lost.groupBy("id", "text_hash").agg(F.sort_array(F.collect_set("pos")).alias("lost"))

    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    whole = F.coalesce(docs[text], F.lit(""))
    joined = docs.select(row, F.coalesce(docs[id].cast("long"), F.lit(LAST_ID)).alias("id"), whole.alias("whole"),
                         F.xxhash64(whole).alias("text_hash")).join(lost, ["id", "text_hash"], "left")

    def without(lines):
        """The stretches of lines between the lost ones."""
        first = lambda i: F.coalesce(F.get("lost", i - 1) + 1, F.lit(0))
        end = lambda i: F.coalesce(F.get("lost", i), F.size(lines))
        return F.flatten(F.transform(F.sequence(F.lit(0), F.size("lost")), lambda i: F.slice(lines, first(i) + 1, end(i) - first(i))))

    results = {
        text: F.when(F.col("lost").isNull(), F.col("whole")).otherwise(
            F.array_join(let(F.split("whole", "\n"), without), "\n")),
        "n_lines": (F.octet_length("whole") - F.octet_length(F.replace("whole", F.lit("\n"))) + 1).cast("long"),
        "n_dropped": F.coalesce(F.size("lost"), F.lit(0)).cast("long"),
    }
    by_name = {name.lower(): value for name, value in results.items()}
    columns = [by_name.pop(c.lower(), F.col("row").getField(c)).alias(c) for c in docs.columns]
    return joined.select(*columns, *[results[name].alias(name) for name in results if name.lower() in by_name])
