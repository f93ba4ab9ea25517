"""Quality rules: repetition and length, then divergence from the usual texts of a language.

For each language the corpus gives a reference: the shares of character classes and of its most common words. A
document is kept when its own histograms are close enough to those of some language by Jensen-Shannon distance and it
has enough of that language's common words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.frames import stored
from tripmart.tables import read_table

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW_WORDS = 5

# Texts with fewer words are too short for a histogram and pass the divergence rule.
MIN_COMPARED_WORDS = 50
MAX_CLASS_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.6

# Part of a language's usual share of common words that a text needs at least. The common words are a small part of all
# words, so a text without any is still near the reference by distance, which only bounds how they are distributed.
MIN_COMMON_PART = 0.25

COMMON_WORDS = 12

# Parts to which the words of a language are dealt by hash. The common words are far more frequent than such a part of the others.
WORD_PARTS = 1024

# A text should hold at least so many of a language's common words for their number to say something. Languages whose words
# seldom repeat need longer texts for that; shorter ones are compared by their characters with the language of their label.
MIN_EXPECTED_COMMON = 8

# Scripts written without spaces. Each of their characters counts as a word of its own among the common words.
_UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
_TERM = f"[{_UNSPACED}]|[^{_UNSPACED}]+"

_SPACE = " \t\n\x0b\f\r"
_SPACES = r"[\x20\x09-\x0D]+"
_SYMBOLS = "#*$%&|<>"
_CLASSES = ["n_lower", "n_upper", "n_other_letters", "n_digits", "n_spaces", "n_symbols", "n_marks"]


def _once(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with new columns that are computed once per row, however often later steps use them.

    A one-element explode keeps the optimizer from copying an expression into each place that refers to it.
    """
    packed = F.explode(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))).alias("__new")
    return df.select("*", packed).select("*", "__new.*").drop("__new")


def _character_classes(df: DataFrame) -> DataFrame:
    """``df`` with ``n_chars`` and the number of characters of its ``text`` in each class."""
    # What is left without lower-case letters is short, so the other counts are cheap.
    df = _once(df, rest=F.regexp_replace("text", r"\p{Ll}+", ""))
    size, rest = F.length("text"), F.length("rest")
    upper, letters = F.regexp_replace("rest", r"\p{Lu}+", ""), F.regexp_replace("rest", r"\p{L}+", "")
    counted = _once(
        df,
        n_chars=size,
        n_lower=size - rest,
        n_upper=rest - F.length(upper),
        n_other_letters=F.length(upper) - F.length(letters),
        n_digits=rest - F.length(F.regexp_replace("rest", r"\p{Nd}+", "")),
        n_spaces=rest - F.length(F.translate("rest", _SPACE, "")),
        n_symbols=rest - F.length(F.translate("rest", _SYMBOLS, "")),
    )
    known = sum((F.col(c) for c in _CLASSES[:-1]), F.lit(0))
    return counted.withColumn("n_marks", F.col("n_chars") - known).drop("rest")


def measures(docs: DataFrame) -> DataFrame:
    """``(doc_id, lang, words, n_words, ...)``: what the rules need to know of every text; null counts as empty."""
    df = _once(
        _character_classes(docs.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text"))),
        words=F.split(F.btrim("text", F.lit(_SPACE)), _SPACES),
        lines=F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
    ).drop("text")
    return df.withColumn("n_words", F.when(F.col("words")[0] == "", 0).otherwise(F.size("words"))).withColumn(
        "n_dup_lines", F.size("lines") - F.size(F.array_distinct("lines"))).drop("lines")


def repeated_words(df: DataFrame) -> DataFrame:
    """``df`` with ``n_repeat_words``: words in windows of five that the text holds at least twice.

    Windows are compared by a 64-bit hash. Only texts with a repeated window sort theirs to find where they lie.
    """
    df = _once(df, hashes=F.transform("words", lambda word: F.xxhash64(word)))
    five = ", ".join(f"hashes[i + {k}]" for k in range(WINDOW_WORDS))
    windows = F.expr(
        f"IF(n_words < {WINDOW_WORDS}, array(), transform(sequence(0, n_words - {WINDOW_WORDS}), i -> xxhash64({five})))")
    df = _once(df, windows=windows.cast("array<bigint>")).drop("hashes")
    df = _once(df, places=F.expr(
        "IF(size(array_distinct(windows)) = size(windows), NULL, array_sort(transform(windows, (h, i) -> struct(h, i))))"))
    df = _once(df, starts=F.expr(
        "array_sort(transform(filter(places, (p, k) -> (k > 0 AND places[greatest(k - 1, 0)].h = p.h) OR "
        "(k < size(places) - 1 AND places[least(k + 1, size(places) - 1)].h = p.h)), p -> p.i))"))
    # A window covers five words, or as many as lie before the next repeated window.
    covered = F.expr(
        f"aggregate(starts, struct(0 AS n, -{WINDOW_WORDS} AS last), "
        f"(a, s) -> struct(a.n + least({WINDOW_WORDS}, s - a.last) AS n, s AS last), a -> a.n)")
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0))).drop("windows", "places", "starts")


def _terms(word: Column) -> Column:
    return F.regexp_extract_all(word, F.lit(_TERM), F.lit(0))


def language_references(docs: DataFrame) -> list[dict]:
    """Per language: ``lang``, shares of the character ``classes``, its most common ``words`` and their ``shares``.

    Counted over all texts with a language. A handful of numbers per language comes to the driver.
    """
    known = docs.filter("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    words = known.select("lang", F.explode(F.split("text", _SPACES)).alias("word")).filter("word != ''")
    spelled = stored(words.groupBy("lang", "word").agg(F.count("*").alias("n")), "word-counts")
    ascii_only = F.length("word") == F.octet_length("word")
    terms = spelled.withColumn("word", F.lower("word")).select(
        "lang", F.explode(F.when(ascii_only, F.array("word")).otherwise(_terms(F.col("word")))).alias("word"), "n").withColumn(
        "part", F.pmod(F.xxhash64("word"), F.lit(WORD_PARTS)))
    # All spellings of a word are in one part, so no word is more common than its part, and the most common ones are at least as
    # common as the largest spellings of as many parts. Only parts that reach the last of these are counted by word.
    parts = stored(terms.groupBy("lang", "part").agg(F.sum("n").alias("n"), F.max("n").alias("largest")), "word-parts")
    least = F.get(F.sort_array(F.collect_list("largest"), asc=False), F.lit(COMMON_WORDS - 1))
    totals = parts.groupBy("lang").agg(F.sum("n").alias("n_terms"), F.coalesce(least, F.lit(0)).alias("least"))
    likely = parts.join(F.broadcast(totals), "lang").filter("n >= least").select("lang", "part", "n_terms")
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    common = terms.join(F.broadcast(likely), ["lang", "part"]).groupBy("lang", "n_terms", "word").agg(F.sum("n").alias("n")).withColumn(
        "place", F.row_number().over(by_count)).filter(F.col("place") <= COMMON_WORDS).groupBy(
        "lang", "n_terms").agg(F.sort_array(F.collect_list(F.struct("word", "n"))).alias("common"))
    # Characters are counted in distinct words, and the spaces are what remains of the texts.
    lengths = known.groupBy("lang").agg(F.sum(F.length("text")).alias("n_text_chars"))
    classes = _character_classes(spelled.withColumnRenamed("word", "text")).groupBy("lang").agg(
        *[F.sum(F.col(c) * F.col("n")).alias(c) for c in ["n_chars", *_CLASSES]]).join(lengths, "lang").withColumn(
        "n_spaces", F.col("n_text_chars") - F.col("n_chars"))
    return [
        {"lang": r.lang, "classes": [r[c] / r.n_text_chars for c in _CLASSES], "words": [w.word for w in r.common],
         "shares": [w.n / r.n_terms for w in r.common]}
        for r in classes.join(common, "lang").orderBy("lang").collect()
    ]


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda total, x: total + x)


def _distance(shares: Column, reference: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) between two histograms."""
    def part(share: Column, middle: Column) -> Column:
        return F.when(share > 0, share * F.log2(share / middle)).otherwise(0.0)

    parts = F.zip_with(shares, reference, lambda p, q: part(p, (p + q) / 2) + part(q, (p + q) / 2))
    return F.sqrt(F.greatest(_total(parts) / 2, F.lit(0.0)))


def _common_counts(df: DataFrame, common: list[str]) -> DataFrame:
    """``df`` with ``n_terms`` and ``n_common``, a map from each of the ``common`` words that a text holds to its count."""
    df = _once(df, split=F.when(F.col("n_other_letters") > 0, F.flatten(F.transform("words", _terms))))
    terms = F.coalesce("split", "words")
    df = _once(df, n_terms=F.size(terms), usual=F.filter(terms, lambda word: F.lower(word).isin(common))).drop("split", "words")
    # One string of all of them, so that counting a word is a fast replacement.
    df = _once(df, found=F.lower(F.concat(F.lit("<"), F.array_join("usual", "><"), F.lit(">"))),
               present=F.array_distinct(F.transform("usual", F.lower))).drop("usual")

    def count(word: Column) -> Column:
        marked = F.concat(F.lit("<"), word, F.lit(">"))
        return (F.length("found") - F.length(F.replace(F.col("found"), marked, F.lit("")))) / F.length(marked)

    return _once(df, n_common=F.map_from_arrays("present", F.transform("present", count))).drop("found", "present")


def with_closeness(df: DataFrame, references: list[dict]) -> DataFrame:
    """The rows of :func:`measures` with ``n_terms`` and ``close``: whether a text is near the reference of some language."""
    df = _common_counts(df, sorted({word for r in references for word in r["words"]}))
    table = df.sparkSession.createDataFrame(
        [(r["lang"], r["classes"], r["words"], r["shares"]) for r in references],
        "lang string, classes array<double>, words array<string>, shares array<double>")
    classes = F.array(*[F.col(c) / F.greatest("n_chars", F.lit(1)) for c in _CLASSES])
    df = _once(df, class_shares=classes, languages=table.agg(F.collect_list(F.struct("*"))).scalar())

    def close(r: Column) -> Column:
        words = F.transform(r["words"], lambda word: F.coalesce(
            F.try_element_at("n_common", word), F.lit(0.0)) / F.greatest("n_terms", F.lit(1)))
        with_rest = [F.concat(x, F.array(1 - _total(x))) for x in (words, r["shares"])]
        usual = (_total(words) >= MIN_COMMON_PART * _total(r["shares"])) & (_distance(*with_rest) <= MAX_WORD_DISTANCE)
        telling = _total(r["shares"]) * F.col("n_terms") >= MIN_EXPECTED_COMMON
        return (_distance(F.col("class_shares"), r["classes"]) <= MAX_CLASS_DISTANCE) & F.when(telling, usual).otherwise(
            F.coalesce(F.col("lang") == r["lang"], F.lit(True)))

    return _once(df, close=F.exists("languages", close)).drop("n_common", "class_shares", "languages")


def quality(docs: DataFrame, references: list[dict]) -> DataFrame:
    """One row per row of ``docs (doc_id, text, lang, ...)`` with its measures and whether it is kept.

    ``base_failed`` marks texts with fewer than 10 words or with over 20 % of words in repeated windows. Of the
    others, those with at least 50 words must be close to the reference of some language in both histograms and have a
    quarter of its share of common words. In scripts without spaces, each character counts as a word here. Without
    references nothing is compared. Other columns are ignored. An empty table gives no rows.
    """
    df = repeated_words(measures(docs))
    if references:
        df = with_closeness(df, references)
        usual = (F.col("n_terms") < MIN_COMPARED_WORDS) | F.col("close")
    else:
        usual = F.lit(True)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    counts = {"n_words": F.col("n_words"), "word_chars": F.col("n_chars") - F.col("n_spaces")} | {
        name: F.col(name) for name in ("n_symbols", "n_dup_lines", "n_repeat_words")}
    return df.select(
        "doc_id", *[c.cast("bigint").alias(name) for name, c in counts.items()], failed.alias("base_failed"),
        (~failed & usual).alias("kept"))


def quality_query(spark: SparkSession, tables: str) -> DataFrame:
    docs = read_table(spark, tables, "documents")
    return quality(docs, language_references(docs))
