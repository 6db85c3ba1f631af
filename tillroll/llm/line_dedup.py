"""Line deduplication by overlapping three-line windows, with DataFrame functions only.

Every run of three consecutive lines is hashed. Where a window repeats one that
starts earlier in the corpus, its lines are removed; overlapping and adjacent
removed windows are merged into runs first, so the text is rebuilt from a few
slices however much of it goes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.llm.storage import Stage

WINDOW_LINES = 3


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _windows(docs: DataFrame, width: int) -> DataFrame:
    """Rows (doc_id, start, h1, h2) of all windows that have a line with text."""
    lines = docs.select("doc_id", _lines(F.col("text")).alias("lines")).where(F.size("lines") >= width)

    def window(i: Column) -> Column:
        own = [F.get("lines", i + k) for k in range(width)]
        blank = F.trim(F.concat(*own)) == ""
        return F.when(~blank, F.struct(i.alias("start"), F.xxhash64(*own).alias("h1"), F.xxhash64(F.lit(width), *own).alias("h2")))

    made = F.transform(F.sequence(F.lit(0), F.size("lines") - width), window)
    return lines.select("doc_id", F.explode(made).alias("w")).where("w is not null").select("doc_id", "w.*")


def repeated_runs(docs: DataFrame, width: int = WINDOW_LINES) -> DataFrame:
    """Per document with repeated windows: line_runs, its runs of lines to remove (first line, line after the last)."""
    stage = Stage(docs.sparkSession, "line-dedup")
    windows = stage.keep(_windows(docs, width), "windows")
    first = stage.keep(
        windows.groupBy("h1", "h2").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("found")).where("found > 1").drop("found"),
        "first",
    )
    later = windows.join(first, ["h1", "h2"]).where((F.col("doc_id") != F.col("first.doc_id")) | (F.col("start") != F.col("first.start")))
    by_doc = Window.partitionBy("doc_id").orderBy("start")
    apart = (F.col("start") > F.lag("start").over(by_doc) + width).cast("int")
    run = F.sum(F.coalesce(apart, F.lit(0))).over(by_doc)
    runs = later.select("doc_id", "start", run.alias("run")).groupBy("doc_id", "run").agg(F.min("start").alias("from"), (F.max("start") + width).alias("to"))
    return stage.keep(runs.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("from", "to"))).alias("line_runs")), "runs")


def dedup_lines(docs: DataFrame, width: int = WINDOW_LINES) -> DataFrame:
    """Documents without the lines of windows that repeat an earlier one.

    docs needs doc_id (long) and text. Windows are compared as they
    stand in the input: the earliest one, by doc_id and line, stays. A window of
    blank lines never counts as repeated, and a text of fewer lines than the
    window is left alone. Returns all columns of docs with the new text, then
    n_lines and n_removed (long), which replace columns of these names. A text
    that loses every line is empty; a null text stays null with no lines. Rows
    that repeat a whole document are treated alike, not as copies of each other.
    Rows without doc_id stay as they are and count for no other document.
    """
    runs = repeated_runs(docs.select("doc_id", "text").where("doc_id is not null"), width)
    whole = docs.select(F.struct("*").alias("doc"))
    found = whole.join(runs.withColumnRenamed("doc_id", "run_of"), F.col("doc.doc_id") == F.col("run_of"), "left")
    lines, cut = _lines(F.col("doc.text")), F.col("line_runs")

    def between(k: Column) -> Column:
        """Lines between removed run k - 1 and removed run k."""
        begin = F.when(k > 0, F.get(cut, k - 1)["to"]).otherwise(0)
        return F.slice(lines, begin + 1, F.greatest(F.coalesce(F.get(cut, k)["from"], F.size(lines)) - begin, F.lit(0)))

    kept = F.flatten(F.transform(F.sequence(F.lit(0), F.size(cut)), between))
    removed = F.aggregate(cut, F.lit(0), lambda total, run: total + run["to"] - run["from"])
    text = F.when(cut.isNull(), F.col("doc.text")).otherwise(F.array_join(kept, "\n"))
    return found.select(
        *[text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns if c not in ("n_lines", "n_removed")],
        F.when(F.col("doc.text").isNull(), 0).otherwise(F.size(lines)).cast("long").alias("n_lines"),
        F.coalesce(removed, F.lit(0)).cast("long").alias("n_removed"),
    )
