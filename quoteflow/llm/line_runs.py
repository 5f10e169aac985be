"""Removal of passages that repeat across documents, by a suffix array over their lines.

Every line is one symbol. Prefix doubling ranks the suffixes of all documents by their first 1,
2, 4, ... lines: a round pairs the rank of a place with the rank of the place behind its run,
sorts the distinct pairs over the cluster and numbers them in order. Places whose run occurs once
leave the array, as no longer run can repeat there. Suffixes that share a run of any length are
one interval of the array, told by the ranks of the run's two ends. In each interval the run
stays at its first place and is removed at the later ones.

A passage repeats if a run of at least ``min_words`` words does. It is enough to look at the
shortest such runs from each line forwards and backwards: together they cover every longer one.

Passages that start or end inside a line are then found word by word in what is left. Words picked
by their hash mark places so that equal passages have equal marks, at least one in each. Only
around marks that occur again are all runs of ``min_words`` words compared.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteflow.llm.workspace import Workspace, without

#: One word in so many marks its place.
_MARKED = 8


def _words(text: Column) -> Column:
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def _lines(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    """Every line with words: its document, its number among them (n) and in the text (at), a hash, its words."""
    words = lambda line: F.size(_words(line))
    lines = F.transform(F.split(F.col(f"`{text}`"), "\n"), lambda line, i: F.struct(
        i.alias("at"), F.xxhash64(line).alias("line"), words(line).alias("words")))
    return (docs.select(F.col(f"`{id_column}`").alias("id"), F.xxhash64(f"`{id_column}`", f"`{text}`").alias("doc"),
                        F.posexplode(F.filter(lines, lambda x: x["words"] > 0)).alias("n", "x"))
            .select("id", "doc", "n", "x.*"))


def _ranked(places: DataFrame, min_words: int, work: Workspace) -> DataFrame:
    """(doc, n, level, rank): ranks of all suffixes by their first 2**level lines, as far as these repeat."""
    here = places.select("doc", "n", F.lit(0).alias("level"), F.col("line").alias("rank"))
    every, level = here, 0
    while 2 << level <= min_words:
        behind = here.select("doc", (F.col("n") - (1 << level)).alias("n"), F.col("rank").alias("b"))
        pairs = work.keep(here.select("doc", "n", F.col("rank").alias("a")).join(behind, ["doc", "n"]), "pairs")
        # Numbered in sorted order; written, as a second sort could number them otherwise.
        names = work.keep(pairs.groupBy("a", "b").count().where("count > 1").orderBy("a", "b")
                          .select("a", "b", F.monotonically_increasing_id().alias("rank")), "names")
        level += 1
        here = work.keep(pairs.join(names, ["a", "b"]).select("doc", "n", F.lit(level).alias("level"), "rank"), f"level{level}")
        every = every.unionByName(here)
        work.drop("pairs", "names")
    return every


def _shortest_runs(places: DataFrame, min_words: int) -> DataFrame:
    """(id, doc, n, m): the m lines from n on are the fewest from, or up to, some line that hold ``min_words`` words."""
    order = Window.partitionBy("doc").orderBy("n")
    item = F.struct("n", "words", F.col("upto").alias("upto"))
    known = (places.withColumn("upto", F.sum("words").over(order))
             .withColumn("ahead", F.collect_list(item).over(order.rowsBetween(0, min_words - 1)))
             .withColumn("back", F.collect_list(item).over(order.rowsBetween(1 - min_words, 0))))
    ahead = known.select("id", "doc", "n", "ahead", (F.size(F.filter(
        "ahead", lambda x: x["upto"] < F.col("upto") - F.col("words") + min_words)) + 1).alias("m"))
    back = known.select("id", "doc", F.col("n").alias("last"), "back", (F.size(F.filter(
        "back", lambda x: F.col("upto") - x["upto"] + x["words"] < min_words)) + 1).alias("m"))
    # A gap in the numbers is a line that occurs once.
    return (ahead.where(F.get("ahead", F.col("m") - 1)["n"] == F.col("n") + F.col("m") - 1).select("id", "doc", "n", "m")
            .unionByName(back.withColumn("n", F.col("last") - F.col("m") + 1)
                         .where(F.get("back", F.size("back") - F.col("m"))["n"] == F.col("n")).select("id", "doc", "n", "m"))
            .distinct())


def repeated_lines(docs: DataFrame, id_column: str = "doc_id", text: str = "text", min_words: int = 50) -> DataFrame:
    """(doc, gone): per document the places of the lines that belong to later copies of repeated passages.

    ``doc`` is xxhash64 of id and text; a place counts all lines of the text from 0.
    """
    work = Workspace(docs.sparkSession, "lines")
    lines = work.keep(_lines(docs, id_column, text).distinct(), "lines")
    often = lines.groupBy("line").count().where("count > 1").select("line")
    places = work.keep(lines.join(often, "line"), "places")
    work.drop("lines")
    ranks = _ranked(places, min_words, work)

    runs = _shortest_runs(places, min_words).withColumn("level", F.floor(F.log2("m")).cast("int"))
    ends = ranks.select("doc", "level", F.col("n").alias("end"), F.col("rank").alias("b"))
    interval = ["m", "rank", "b"]
    named = work.keep(runs.join(ranks, ["doc", "level", "n"]).withColumn("end", F.expr("n + m - shiftleft(1, level)"))
                      .join(ends, ["doc", "level", "end"]).select("id", "doc", "n", *interval), "runs")
    place = F.struct(F.col("id").isNull().alias("nameless"), "id", "doc", "n")
    first = named.groupBy(*interval).agg(F.min(place).alias("first"), F.count("*").alias("copies")).where("copies > 1")
    later = (named.join(first.drop("copies"), interval).where(place != F.col("first"))
             .select("doc", F.explode(F.expr("sequence(n, n + m - 1)")).alias("n")).distinct())
    gone = work.keep(later.join(places.select("doc", "n", "at"), ["doc", "n"]).groupBy("doc").agg(F.collect_set("at").alias("gone")), "gone")
    work.drop(*(set(work.tables) - {"gone"}))
    return gone


def drop_repeated_runs(docs: DataFrame, id_column: str = "doc_id", text: str = "text", min_words: int = 50) -> DataFrame:
    """``docs`` without the later copies of passages of at least ``min_words`` words that repeat line by line.

    The first copy, by id, stays; each distinct line stays somewhere. ``removed_lines`` counts
    what a text has lost; a text that was a copy as a whole is left empty. Words are parted by
    ASCII white space. Rows that repeat id and text count as one document and come out alike; a null id
    comes last. Null, empty and blank texts stay as they are. An input column removed_lines is
    replaced.
    """
    gone = repeated_lines(docs, id_column, text, min_words)
    rows = without(docs, "removed_lines")
    lines, value = F.split(F.col(f"row.`{text}`"), "\n"), F.col(f"row.`{text}`")
    left = F.transform(F.array(lines), lambda all_lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), "gone"), lambda i: F.get(all_lines, i)), "\n"))[0]
    return (rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"),
                        F.xxhash64(f"`{id_column}`", f"`{text}`").alias("doc"))
            .join(gone, "doc", "left")
            .select(*[F.when(F.col("gone").isNull(), value).otherwise(left).alias(c) if c == text else F.col(f"row.`{c}`")
                      for c in rows.columns],
                    F.coalesce(F.size("gone"), F.lit(0)).alias("removed_lines")))


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is read."""
    return F.transform(F.array(value), use)[0]


def _word_hashes(text: Column) -> Column:
    return F.transform(_words(text), lambda w: F.xxhash64(w))


def _hash_of_run(hashes: Column, start: Column, length: int) -> Column:
    return F.xxhash64(F.slice(hashes, start + 1, F.lit(length)))


def _marks(hashes: Column, min_words: int) -> Column:
    """(at, mark) of a text: every run of ``min_words`` words holds one whose place depends on the run alone.

    A mark covers half as many words. It starts at a picked word, or where none was picked for so
    long that a run could otherwise be without one.
    """
    length = (min_words + 1) // 2
    gap, last = min_words - length, F.size(hashes) - length
    picked = F.filter(F.sequence(F.lit(0), last), lambda i: F.pmod(F.get(hashes, i), F.lit(_MARKED)) == 0)
    between = lambda ends: F.flatten(F.zip_with(
        F.concat(F.array(F.lit(-1)), ends), F.concat(ends, F.array(last + 1)),
        lambda a, b: F.when(a + gap + 1 < b, F.sequence(a + gap + 1, b - 1)).otherwise(F.array().cast("array<int>"))))
    places = _bind(picked, lambda ends: F.concat(ends, between(ends)))
    return F.transform(places, lambda i: F.struct(i.alias("at"), _hash_of_run(hashes, i, length).alias("mark")))


def repeated_words(docs: DataFrame, id_column: str, text: str, min_words: int, work: Workspace) -> DataFrame:
    """(doc, starts): where in a document runs of ``min_words`` words start that stand at an earlier place too.

    ``doc`` is xxhash64 of id and text; words are counted from 0.
    """
    texts = docs.select(F.col(f"`{id_column}`").alias("id"), F.xxhash64(f"`{id_column}`", f"`{text}`").alias("doc"), F.col(f"`{text}`").alias("text"))
    marks = work.keep(texts.select("doc", F.explode(_bind(_word_hashes(F.col("text")), lambda h: F.when(
        F.size(h) >= min_words, _marks(h, min_words)))).alias("x")).select("doc", "x.*"), "marks")
    often = marks.groupBy("mark").count().where("count > 1").select("mark")
    near = work.keep(marks.join(often, "mark").groupBy("doc").agg(F.collect_set("at").alias("near")), "near")
    work.drop("marks")

    reach = min_words - (min_words + 1) // 2
    around = lambda h: F.array_distinct(F.flatten(F.transform("near", lambda i: F.sequence(
        F.least(F.greatest(i - reach, F.lit(0)), F.size(h) - min_words), F.least(i, F.size(h) - min_words)))))
    # Rows that repeat id and text go while whole; the join has put them side by side.
    runs = work.keep(texts.join(near, "doc").dropDuplicates(["doc"]).select("id", "doc", F.explode(_bind(_word_hashes(F.col("text")), lambda h: F.transform(
        around(h), lambda i: F.struct(i.alias("at"), _hash_of_run(h, i, min_words).alias("run"))))).alias("x"))
        .select("id", "doc", "x.*"), "word_runs")
    work.drop("near")
    place = F.struct(F.col("id").isNull().alias("nameless"), "id", "doc", "at")
    first = runs.groupBy("run").agg(F.min(place).alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    # A run that overlaps its first place is one passage of repeating words, not a copy.
    later = runs.join(first, "run").where((F.col("doc") != F.col("first.doc")) | (F.col("at") >= F.col("first.at") + min_words))
    starts = work.keep(later.groupBy("doc").agg(F.sort_array(F.collect_list("at")).alias("starts")), "starts")
    work.drop("word_runs")
    return starts


def _without_words(text: Column, starts: Column, min_words: int) -> Column:
    """``text`` less the runs of ``min_words`` words at ``starts``; where a run ended a line, the line still ends."""
    pieces = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"), F.lit(0))
    kept = lambda all_pieces: F.zip_with(
        F.concat(F.array(F.lit(0)), F.transform(starts, lambda i: i + min_words)), F.concat(starts, F.array(F.size(all_pieces))),
        lambda a, b: F.concat(
            F.when((a > 0) & (a <= b) & F.get(all_pieces, a - 1).contains("\n"), "\n").otherwise(""),
            F.array_join(F.slice(all_pieces, a + 1, F.greatest(b - a, F.lit(0))), "")))
    return F.concat(F.regexp_extract(text, r"^[\x20\x09-\x0D]*", 0), _bind(pieces, lambda p: F.array_join(kept(p), "")))


def drop_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text: str = "text", min_words: int = 50) -> DataFrame:
    """``docs`` without the later copies of passages of at least ``min_words`` words, wherever in a line they start.

    Whole lines go first, as in ``drop_repeated_runs``; ``removed_words`` counts the words that a
    text has lost beyond these. An input column of this name is replaced.
    """
    work = Workspace(docs.sparkSession, "passages")
    left = work.keep(drop_repeated_runs(without(docs, "removed_words"), id_column, text, min_words), "left")
    starts = repeated_words(left, id_column, text, min_words, work)
    value, rows = F.col(f"row.`{text}`"), left.select(F.struct(*[F.col(f"`{c}`") for c in left.columns]).alias("row"),
                                                      F.xxhash64(f"`{id_column}`", f"`{text}`").alias("doc"))
    # Each run adds what reaches beyond the run before it.
    lost = F.aggregate("starts", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda sum_, i: F.struct(
        (sum_["n"] + i + min_words - F.greatest(i, sum_["end"])).alias("n"), (i + min_words).alias("end")), lambda sum_: sum_["n"])
    return (rows.join(starts, "doc", "left")
            .select(*[F.when(F.col("starts").isNull(), value).otherwise(_without_words(value, F.col("starts"), min_words)).alias(c)
                      if c == text else F.col(f"row.`{c}`") for c in left.columns],
                    F.coalesce(lost, F.lit(0)).alias("removed_words")))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All documents with later copies of passages of 50 words and more taken out."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return drop_repeated_passages(docs).select("doc_id", "removed_lines", "removed_words", "text")
