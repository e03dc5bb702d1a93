"""Rule-based quality filter for documents: a table of thresholds compiled into one projection of text ratios.

Every measure is a built-in expression over the row's own text, so the filter needs no Python, and no shuffle but for
the words of very long texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.llm.row_keys import with_row_key
from cadence.sinks.tables import settle
from cadence.tables import table_path

WHITE_SPACE = r"[\x09-\x0D]"
NOT_WHITE_SPACE = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
NOT_LATIN = r"[\p{L}\p{M}&&[^\p{IsLatin}]]"

# Frequent function words, and the languages they are from: English, French, German and Spanish.
STOP_WORD_LANGUAGES = ("en", "fr", "de", "es")
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "it", "for", "with", "was", "on", "as", "by", "this",
    "de", "la", "le", "les", "et", "des", "en", "un", "du", "que", "dans", "pour",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "ein", "nicht",
    "el", "los", "y", "del", "las", "una", "por", "con", "para",
)

# (ratio, least, most): a document outside any of the bounds is rejected.
THRESHOLDS = (
    ("chars_per_word", 2.0, 20.0),
    ("symbols_per_word", None, 0.2),
    ("stop_word_share", 0.05, None),
    ("duplicate_line_share", None, 0.5),
)

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_stop_words", "n_repeat_words")
LONG_TEXT = 1 << 20

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def _next(values: str) -> Column:
    """The array without its first item, to pair each item with the one after it."""
    return F.slice(values, F.lit(2), F.greatest(F.size(values) - 1, F.lit(0)))


def _with_equal_neighbour(values: str, key, position) -> Column:
    """The positions of those items of a sorted array whose key equals that of the item before or after."""
    pairs = F.zip_with(values, _next(values), lambda a, b: F.when(key(a) == key(b), F.array(position(a), position(b))))
    return F.array_distinct(F.flatten(F.filter(pairs, lambda pair: pair.isNotNull())))


def with_text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules use: words, their characters, symbols, lines, stop words and repeats.

    ``n_dup_lines`` counts the lines with a word that equal an earlier line. ``n_repeat_words`` counts the words in
    three-word windows that occur at least twice in the text. A null text counts as empty. Texts of over ``LONG_TEXT``
    bytes are counted word by word in rows of their own, with the same result, as the lists of all their words would
    fill a task's memory.
    """
    is_long = F.coalesce(F.octet_length(text) > LONG_TEXT, F.lit(False))
    long = settle(docs.filter(is_long), "long-texts")
    if long.isEmpty():
        return _measured_in_place(docs, text)
    return _measured_in_place(docs.filter(~is_long), text).unionByName(_measured_by_word(long, text))


def _measured_by_word(docs: DataFrame, text: str) -> DataFrame:
    """The measures by joins and windows over one row for each word and line."""
    held = with_row_key(docs.select(F.struct(*(c for c in docs.columns if c not in MEASURES)).alias("doc"), F.col(text).alias("text")), "row")
    words = held.select("row", F.posexplode(F.split(F.regexp_replace("text", WHITE_SPACE, " "), " ")).alias("at", "word")).filter("word <> ''")
    in_text = Window.partitionBy("row").orderBy("at")
    following = lambda n: F.lead("hash", n).over(in_text)
    window = F.when(following(2).isNotNull(), F.xxhash64(F.xxhash64("hash", following(1)), F.xxhash64(following(1), following(2))))
    again = F.col("window").isNotNull() & (F.count("*").over(Window.partitionBy("row", "window")) > 1)
    before = lambda n: F.lag("again", n, False).over(in_text)
    by_word = (
        words.select("row", "at", F.xxhash64("word").alias("hash"), F.length("word").alias("chars"), F.col("word").isin(*STOP_WORDS).alias("stop"))
        .withColumn("window", window).withColumn("again", again).withColumn("covered", F.col("again") | before(1) | before(2))
        .groupBy("row").agg(F.count("*").alias("n_words"), F.sum("chars").alias("word_chars"), F.count_if("stop").alias("n_stop_words"),
                            F.count_if("covered").alias("n_repeat_words")))
    lines = held.select("row", F.explode(F.split("text", "\n")).alias("line")).filter(F.col("line").rlike(NOT_WHITE_SPACE))
    by_line = lines.groupBy("row", "line").count().groupBy("row").agg(F.sum("count").alias("n_lines"), F.sum(F.col("count") - 1).alias("n_dup_lines"))
    n_symbols = F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, ""))
    return held.withColumn("n_symbols", n_symbols).drop("text").join(by_word, "row", "left").join(by_line, "row", "left").select(
        "doc.*", *(F.coalesce(F.col(m).cast("long"), F.lit(0).cast("long")).alias(m) for m in MEASURES))


def _measured_in_place(docs: DataFrame, text: str) -> DataFrame:
    """The measures by expressions over the row's own text."""
    # A window's position fills the low 31 bits of a long below its hash: sorting plain longs rules out nearly all
    # windows that occur once, and only the rest are compared by the whole hash.
    high = lambda k: F.shiftright(k, 31)
    position = lambda k: k.bitwiseAND(F.lit(0x7FFFFFFF)).cast("int")
    hashed = F.transform("_likely", lambda i: F.struct(F.get("_windows", i).alias("h"), i.alias("i")))
    covered = F.zip_with("_starts", _next("_starts"), lambda a, b: F.least(F.coalesce(b - a, F.lit(3)), F.lit(3)))
    measures = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.length("_text") - F.length(F.regexp_replace("_text", SYMBOLS, "")),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_stop_words": F.size(F.filter("_words", lambda w: w.isin(*STOP_WORDS))),
        "n_repeat_words": F.aggregate(covered, F.lit(0), lambda a, b: a + b),
    }
    staged = (
        docs.drop(*measures).withColumn("_text", F.coalesce(F.col(text), F.lit("")))
        .withColumn("_words", F.array_remove(F.split(F.regexp_replace("_text", WHITE_SPACE, " "), " "), ""))
        .withColumn("_lines", F.filter(F.split("_text", "\n"), lambda line: line.rlike(NOT_WHITE_SPACE)))
        .withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
        .withColumn("_pairs", F.zip_with("_hashes", _next("_hashes"), lambda a, b: F.xxhash64(a, b)))
        .withColumn("_windows", F.slice(F.zip_with("_pairs", _next("_pairs"), lambda a, b: F.xxhash64(a, b)),
                                        F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0))))
        .withColumn("_packed", F.sort_array(F.transform(
            "_windows", lambda h, i: F.shiftleft(high(h), 31).bitwiseOR(i.cast("long")))))
        .withColumn("_likely", _with_equal_neighbour("_packed", high, position))
        .withColumn("_hashed", F.sort_array(hashed))
        .withColumn("_starts", F.sort_array(
            _with_equal_neighbour("_hashed", lambda s: s["h"], lambda s: s["i"])))
    )
    # As a generated row the measures are computed once. As plain columns, a later filter on them would be moved in
    # front of all these steps, with every step written out wherever it is used.
    row = F.struct(*(value.cast("long").alias(name) for name, value in measures.items()))
    return staged.select(*(c for c in docs.columns if c not in measures), F.inline(F.array(row)))


def has_stop_words(docs: DataFrame, text: str = "text", language: str = "lang") -> Column:
    """Whether the list of stop words covers a document's language.

    Without a language label the script decides: texts mostly in other letters than Latin ones are not covered.
    """
    others = F.length(text) - F.length(F.regexp_replace(text, NOT_LATIN, ""))
    latin = F.coalesce(2 * others <= F.length(F.regexp_replace(text, r"\s", "")), F.lit(True))
    if language not in docs.columns:
        return latin
    return F.coalesce(F.lower(F.regexp_extract(language, "^[A-Za-z]*", 0)).isin(*STOP_WORD_LANGUAGES), latin)


def passes(thresholds=THRESHOLDS, stop_words: Column | None = None) -> Column:
    """One condition over the measures of :func:`with_text_measures` that holds when every bound does.

    Where ``stop_words`` is false, the share of stop words says nothing and is not bounded.
    """
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    ratios = {
        "chars_per_word": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "stop_word_share": F.col("n_stop_words") / words,
        "duplicate_line_share": F.col("n_dup_lines") / lines,
    }
    verdict = F.lit(True)
    for name, least, most in thresholds:
        bound = F.lit(True)
        if least is not None:
            bound = bound & (ratios[name] >= least)
        if most is not None:
            bound = bound & (ratios[name] <= most)
        if name == "stop_word_share" and stop_words is not None:
            bound = bound | ~stop_words
        verdict = verdict & bound
    return verdict


def judge_quality(docs: DataFrame, text: str = "text", thresholds=THRESHOLDS, language: str = "lang") -> DataFrame:
    """Add the text measures, ``base_failed`` and ``kept`` to each document.

    ``base_failed`` marks texts of under 50 words, or with over half of their words in repeated three-word windows.
    ``kept`` is false for those and otherwise says whether all thresholds hold; stop words are only asked of texts
    in a language that the list covers. Null and empty texts fail. The measures replace columns of the same names;
    other columns pass through.
    """
    measured = with_text_measures(docs, text)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & passes(thresholds, has_stop_words(docs, text, language)))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text measures and the keep-or-reject verdict of every document."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text", "lang")
    return judge_quality(docs).drop("text", "lang")
