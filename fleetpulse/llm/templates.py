"""Dropping boilerplate: lines that recur across documents, exactly or by their template.

Exact copies count from a few documents on, the fewer the longer the line. For templates, which
are looser and need more documents, lines are parsed by a tree of fixed depth, as log templates are: first by their number of
words, then by their leading words, where any word with a digit counts as a variable field.
A line that is not mostly fixed words, such as a row of numbers, only equals its exact copies.
In a leaf, the usual word of each place makes the template, and lines that agree with it in
most places belong to it. The others go to deeper leaves, by their word at one more place, and
are parsed again there, until no leaf has lines of enough documents. To compare places without
moving texts, a line is represented by 16 hashed bits for each word; a short line, where few
words decide, by 32.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.session import new_work_dir

_KEY = "_line_owner"
_SHORT = 12  # lines of fewer words carry 32 bits for each


def _stored(rows: DataFrame) -> DataFrame:
    """The same rows from a table written to the shared folder; unlike a checkpoint, this computes them once."""
    path = new_work_dir(rows.sparkSession, "lines")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def parse_lines(docs: DataFrame, doc_id: str, text: str, depth: int, min_words: int) -> DataFrame:
    """(owner, doc_id, line_no, n_words, exact, leaf, profile, finer) for each line with a word; the last
    three are null for lines of fewer than ``min_words`` words."""
    body = F.col(f"`{text}`")
    lines = docs.select(
        F.xxhash64(F.col(f"`{doc_id}`"), body).alias("owner"),
        F.col(f"`{doc_id}`").alias("doc_id"),
        F.posexplode(F.split(body, "\n")).alias("line_no", "line"),
    )
    words = F.regexp_extract_all("line", F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    lines = lines.select("owner", "doc_id", "line_no", words.alias("words"), F.col("line").rlike("[0-9]").alias("digits")).filter(F.size("words") > 0)
    lines = lines.withColumn("n_words", F.size("words")).withColumn("exact", F.xxhash64("words"))
    fields = F.when(F.col("digits"), F.size(F.filter("words", lambda w: w.rlike("[0-9]")))).otherwise(0)
    lines = lines.withColumn("worded", fields * 2 < F.size("words"))
    general = F.transform("words", lambda w: F.when(w.rlike("[0-9]"), F.lit("<*>")).otherwise(w))
    lines = lines.withColumn("words", F.when(F.col("digits") & F.col("worded"), general).otherwise(F.col("words")))
    lines = lines.withColumn("words", F.transform("words", lambda w: F.xxhash64(w)))
    profile = F.transform("words", lambda w: F.shiftright(w, 48).cast("smallint"))
    finer = F.transform("words", lambda w: F.shiftright(F.shiftleft(w, 16), 48).cast("smallint"))
    finer = F.when(F.size("words") < _SHORT, finer)
    leading = F.when(F.col("worded"), F.lit(depth)).otherwise(F.size("words"))
    leaf = F.xxhash64(F.size("words"), F.slice("words", F.lit(1), leading))
    parsed = {"leaf": leaf, "profile": profile, "finer": finer}
    parsed = [F.when(F.col("n_words") >= min_words, c).alias(name) for name, c in parsed.items()]
    return lines.select("owner", "doc_id", "line_no", "n_words", "exact", *parsed)


def _later_lines(lines: DataFrame, key: str, enough: Column) -> DataFrame:
    """Lines of each group by ``key`` that is ``enough``, with ``later``: whether the document with the
    smallest doc_id is another one. For lines of other groups ``later`` is null."""
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "owner")).alias("first")
    groups = lines.groupBy(key).agg(enough.alias("enough"), first).filter("enough")
    # Stored first, so that Spark can split the join of a large group.
    groups = _stored(groups.select(F.col(key).alias("_group"), F.col("first.owner").alias("first")))
    return lines.join(groups, F.col(key) == F.col("_group"), "left").withColumn("later", F.col("owner") != F.col("first"))


def copied_lines(lines: DataFrame, few_docs: int, copied_words: int) -> DataFrame:
    """(owner, line_no) of the lines that ``few_docs`` documents or more have word for word, with
    ``copied_words`` words or more in all of these together, but for the first document's."""
    n = F.count_distinct("owner")
    enough = (n >= few_docs) & (n * F.min("n_words") >= copied_words)
    return _later_lines(lines.select("owner", "doc_id", "line_no", "n_words", "exact"), "exact", enough).filter("later").select("owner", "line_no")


def recurring_lines(lines: DataFrame, min_docs: int, agreement: float) -> DataFrame:
    """(owner, line_no) of the lines whose template occurs in ``min_docs`` documents or more, but
    for those of the document with the smallest doc_id, which keeps them."""
    many = F.count_distinct("owner") >= min_docs
    whole = F.zip_with("profile", F.coalesce("finer", "profile"), lambda a, b: F.shiftleft(a.cast("int"), 16).bitwiseXOR(b.cast("int")))
    lines = lines.filter("leaf is not null").select("owner", "doc_id", "line_no", "leaf", whole.alias("profile"))
    found = lines.select("owner", "line_no").limit(0)
    while True:
        busy = lines.groupBy("leaf").agg(many.alias("many")).filter("many").select("leaf")
        lines = _stored(lines.join(busy, "leaf"))
        if lines.isEmpty():
            return found

        # The usual word of each place, and the place to part the other lines by: where the fewest have a rare word.
        places = lines.select("leaf", F.posexplode("profile").alias("place", "word"))
        places = places.groupBy("leaf", "place", "word").agg(F.count("*").alias("n"))
        places = places.groupBy("leaf", "place").agg(
            F.max(F.struct("n", "word")).alias("most"),
            F.sum(F.when(F.col("n") >= min_docs, F.col("n")).otherwise(0)).alias("common"),
            (F.count("*") > 1).alias("varied"),
        )
        usual = places.groupBy("leaf").agg(
            F.array_sort(F.collect_list(F.struct("place", "most.word"))).alias("template"),
            F.max(F.when(F.col("varied"), F.struct("common", "place"))).alias("parting"),
        )
        same = F.size(F.filter(F.zip_with("profile", F.col("template.word"), lambda a, b: a == b), lambda x: x))
        alone = F.xxhash64("leaf", "owner", "line_no")
        fits = F.when(same >= agreement * F.size("profile"), F.col("leaf")).otherwise(alone).alias("fits")
        deeper = F.xxhash64("leaf", "parting.place", F.get("profile", F.col("parting.place"))).alias("deeper")
        lines = _stored(lines.join(usual, "leaf").select("owner", "doc_id", "line_no", "profile", fits, deeper))
        lines = _stored(_later_lines(lines, "fits", many))
        found = found.unionByName(lines.filter("later").select("owner", "line_no"))
        lines = lines.filter("later is null").select("owner", "doc_id", "line_no", F.col("deeper").alias("leaf"), "profile")


def _remaining(part: Column) -> Column:
    """The ``lines`` of a text without those whose numbers are in ``gone``."""
    numbers = F.array_except(F.sequence(F.lit(0), F.size(part["lines"]) - 1), part["gone"])
    return F.array_join(F.transform(numbers, lambda i: F.get(part["lines"], i)), "\n")


def drop_recurring_lines(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    few_docs: int = 3,
    copied_words: int = 60,
    min_docs: int = 20,
    min_words: int = 4,
    depth: int = 4,
    agreement: float = 0.7,
    dropped: str = "dropped_lines",
) -> DataFrame:
    """All rows and columns, the text without boilerplate lines, and ``dropped``: the numbers of
    the lines that went, from 0 (an empty array if none).

    A line goes if ``few_docs`` documents or more have it word for word and their copies make
    ``copied_words`` words or more: 20 words in 3 documents, or 3 words in 20. It also goes if it has
    ``min_words`` words and its template occurs in ``min_docs`` documents or more. An earlier document
    (by doc_id, null last) keeps it; so no wording leaves the corpus. Lines that only two documents
    share stay: these are mostly copies of each other, which should go or stay as a whole.
    A null text stays null. Repeated rows count as one document, and are
    treated alike. A document may be left with an empty text. A column named as ``dropped`` is replaced.
    """
    lines = _stored(parse_lines(docs, doc_id, text, depth, min_words))
    gone = copied_lines(lines, few_docs, copied_words).unionByName(recurring_lines(lines, min_docs, agreement))
    gone = gone.groupBy("owner").agg(F.array_sort(F.collect_set("line_no")).alias("_line_gone")).withColumnRenamed("owner", "_line_of")
    body = F.col(f"`{text}`")
    rows = docs.withColumn(_KEY, F.xxhash64(F.col(f"`{doc_id}`"), body)).join(gone, F.col(_KEY) == F.col("_line_of"), "left")
    # Bound to a name, so that the text is split once; the time grows with the number of lines alone.
    parts = F.array(F.struct(F.split(body, "\n").alias("lines"), F.col("_line_gone").alias("gone")))
    kept = F.transform(parts, _remaining)[0]
    cleaned = F.when(F.col("_line_gone").isNull(), body).otherwise(kept)
    columns = [cleaned.alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns if c != dropped]
    return rows.select(*columns, F.coalesce("_line_gone", F.array().cast("array<int>")).alias(dropped))
