"""Count tables of a multi-label multinomial Naive Bayes model, and classification with them.

Documents carry ``tokens array<string>`` and ``labels array<string>`` (repeats kept). The model is
one table ``label, word, n`` holding four kinds of rows:

* ``(label, word, n)``  - occurrences of ``word`` in documents carrying ``label``;
* ``(label, '*', n)``   - all tokens under ``label`` (0 when its documents have none);
* ``(label, NULL, n)``  - documents per label, each label match counted;
* ``('*', NULL, n)``    - all documents, those without a label included.

A document carrying a label twice counts twice. All counts are plain aggregations, so Spark
combines them map-side before the shuffle; a hot label or word costs one partial row per task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexifact.functions.text import cat_labels, tokenize
from lexifact.sources.workspace import ensure_checkpoint_dir

ALL = "*"


def with_tokens_and_labels(docs: DataFrame, pattern: str | None = None) -> DataFrame:
    """Add ``tokens`` (from ``text``) and ``labels`` (category matches of ``label_field``)."""
    labels = cat_labels("label_field") if pattern is None else cat_labels("label_field", pattern)
    return docs.withColumn("tokens", tokenize("text")).withColumn("labels", labels)


def label_word_counts(docs: DataFrame) -> DataFrame:
    """``label, word, n``: occurrences of each word under each label."""
    return (
        docs.select(F.explode("labels").alias("label"), "tokens")
        .select("label", F.explode("tokens").alias("word"))
        .groupBy("label", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def label_token_totals(docs: DataFrame) -> DataFrame:
    """``label, n``: tokens under each label; a label seen only on empty documents has 0."""
    return (
        docs.select(F.explode("labels").alias("label"), F.size("tokens").cast("long").alias("k"))
        .groupBy("label")
        .agg(F.sum("k").alias("n"))
    )


def label_doc_counts(docs: DataFrame) -> DataFrame:
    """``label, n``: documents per label, counting every match."""
    return docs.select(F.explode("labels").alias("label")).groupBy("label").agg(F.count(F.lit(1)).alias("n"))


def corpus_doc_count(docs: DataFrame) -> DataFrame:
    """``n``: all documents, including those with no label (not the sum of the label counts)."""
    return docs.agg(F.count(F.lit(1)).alias("n"))


def merge_counts(*tables: DataFrame) -> DataFrame:
    """Sum partial count tables by ``(label, word)``; a NULL word is a key value of its own."""
    if not tables:
        raise ValueError("merge_counts needs at least one table")
    union = tables[0].select("label", "word", "n")
    for t in tables[1:]:
        union = union.unionByName(t.select("label", "word", "n"))
    # groupBy treats NULL as one group, which is what the document-count keys need.
    return union.groupBy("label", "word").agg(F.sum("n").cast("long").alias("n"))


def nb_train(docs: DataFrame) -> DataFrame:
    """The whole count model in one pass over the documents and one aggregation.

    Each document expands to ``('*', NULL, 1)`` and, per label match, to ``(label, NULL, 1)``,
    ``(label, '*', number of tokens)`` and ``(label, token, 1)`` per token; one ``sum`` per key,
    combined map-side, yields all four kinds of row. No token contains ``*``, so keys never mix.
    """
    per_label = docs.select(
        F.explode(F.concat(F.array(F.lit(ALL)), F.col("labels"))).alias("label"), "tokens"
    )
    words = F.when(F.col("label") == ALL, F.array(F.lit(None).cast("string"))).otherwise(
        F.concat(F.array(F.lit(None).cast("string"), F.lit(ALL)), F.col("tokens"))
    )
    rows = per_label.select("label", "tokens", F.posexplode(words).alias("pos", "word"))
    n = F.when(F.col("pos") == 1, F.size("tokens")).otherwise(F.lit(1)).cast("long")
    return rows.groupBy("label", "word").agg(F.sum(n).alias("n"))


def count_key(label: str = "label", word: str = "word") -> F.Column:
    """Text key of a count row: ``Y=<label>`` then ``,W=<word>`` when the word is not NULL."""
    return F.concat(F.lit("Y="), F.col(label), F.coalesce(F.concat(F.lit(",W="), F.col(word)), F.lit("")))


def top_words_per_label(word_counts: DataFrame, k: int = 10, salt: int = 64) -> DataFrame:
    """``label, rank, word, n``: the ``k`` most frequent words of each label.

    Ranks by ``n`` descending, ties by word in binary order. Two steps keep every sort small:
    each label's words are first cut into ``salt`` groups by a hash of the word and only the top
    ``k`` of each group survive, then one window per label ranks at most ``k * salt`` candidates.
    A label covering most of the corpus therefore never sorts its whole vocabulary in one task.
    """
    from pyspark.sql import Window

    order = [F.col("n").desc(), F.col("word").asc()]
    part = F.pmod(F.xxhash64(F.col("word")), F.lit(salt))
    first = (
        word_counts.withColumn("_s", part)
        .withColumn("_r", F.row_number().over(Window.partitionBy("label", "_s").orderBy(*order)))
        .where(F.col("_r") <= k)
    )
    return (
        first.withColumn("rank", F.row_number().over(Window.partitionBy("label").orderBy(*order)))
        .where(F.col("rank") <= k)
        .select("label", F.col("rank").cast("int").alias("rank"), "word", "n")
    )


def dependent_words(docs: DataFrame, *, min_docs: int = 5, min_statistic: float = 10.83, max_labels: int = 100_000) -> DataFrame:
    """``word``: words in at least ``min_docs`` documents whose presence depends on some label.

    Dependence is the chi-squared statistic of the two-by-two table (has the word, has the label); 10.83
    is its 0.1 % point. Repeats within a document do not count. Labels that never meet the word count,
    too: among them the statistic grows with the label's documents, so only the most common one matters.
    """
    seen = docs.select(F.array_distinct("tokens").alias("tokens"), F.array_distinct("labels").alias("labels"))
    total = seen.count()
    sizes = label_doc_counts(seen).orderBy(F.col("n").desc(), "label").limit(max_labels + 1).collect()
    if len(sizes) > max_labels:
        raise ValueError(f"more than max_labels={max_labels} labels")
    if not sizes:
        return seen.select(F.explode("tokens").alias("word")).where("false")
    by_size = F.array(*[F.struct(F.lit(r["label"]).alias("label"), F.lit(float(r["n"])).alias("n")) for r in sizes])
    size_of = F.map_from_entries(by_size)

    def statistic(both: F.Column, word: F.Column, label: F.Column) -> F.Column:
        d = F.lit(float(total))
        divisor = word * label * (d - word) * (d - label)
        return F.when(divisor != 0, d * F.pow(d * both - word * label, 2) / divisor).otherwise(0.0)

    counts = label_word_counts(seen.withColumn("labels", F.concat(F.array(F.lit(ALL)), "labels")))
    with_all = counts.groupBy("word").agg(
        F.max(F.when(F.col("label") == ALL, F.col("n"))).cast("double").alias("n"),
        F.collect_list(F.when(F.col("label") != ALL, F.struct("label", F.col("n").cast("double").alias("n")))).alias("met"),
    ).where(F.col("n") >= min_docs)
    met = F.exists("met", lambda m: statistic(m["n"], F.col("n"), size_of[m["label"]]) >= min_statistic)
    # The most common label that a word never meets is among the first size(met) + 1.
    names = F.transform("met", lambda m: m["label"])
    missed = F.get(F.filter(F.slice(by_size, F.lit(1), F.size("met") + 1), lambda c: ~F.array_contains(names, c["label"])), F.lit(0))
    return with_all.where(met | F.coalesce(statistic(F.lit(0.0), F.col("n"), missed["n"]) >= min_statistic, F.lit(False))).select("word")


def with_only_words(model: DataFrame, words: DataFrame) -> DataFrame:
    """The count model as if the documents held only ``words``; document counts stay as they are."""
    is_word = F.col("word").isNotNull() & (F.col("word") != ALL)
    kept = model.where(is_word).join(words, "word", "left_semi").select("label", "word", "n")
    # Every label keeps its total, 0 if none of its words is left.
    totals = kept.select("label", "n").unionByName(model.where(F.col("word") == ALL).select("label", F.lit(0).cast("long").alias("n")))
    totals = totals.groupBy("label").agg(F.sum("n").alias("n")).select("label", F.lit(ALL).alias("word"), "n")
    return kept.unionByName(totals).unionByName(model.where(F.col("word").isNull()).select("label", "word", "n"))


def classify(model: DataFrame, docs: DataFrame, *, max_labels: int = 100_000) -> DataFrame:
    """Most probable label of each document under a count model, with Laplace smoothing.

    ``score(d, y) = ln((docs_y + 1) / (D + L)) + sum over tokens w of ln((n_yw + 1) / (tokens_y + V))``
    where ``D`` counts training documents, ``L`` labels and ``V`` distinct training words. Unseen
    words contribute ``ln(1 / (tokens_y + V))``. Rewritten as
    ``prior_y - |d| ln(tokens_y + V) + sum over (w in d, n_yw > 0) of c_dw ln(n_yw + 1)``, only
    words the document shares with the model need a join; the rest is per-label arithmetic.
    Returns ``doc_id, label, score`` with ties to the smallest label in binary order.
    """
    ensure_checkpoint_dir(model.sparkSession)
    model = model.checkpoint()
    word_rows = model.where(F.col("word").isNotNull() & (F.col("word") != ALL) & (F.col("label") != ALL))
    doc_rows = model.where(F.col("word").isNull() & (F.col("label") != ALL)).select("label", F.col("n").alias("docs"))
    tot_rows = model.where(F.col("word") == ALL).select("label", F.col("n").alias("tokens"))
    stats_df = doc_rows.join(tot_rows, "label", "full_outer").na.fill(0, ["docs", "tokens"])
    # The label statistics are L small rows; they become literals of the plan after a size check.
    stats = stats_df.limit(max_labels + 1).collect()
    n_labels = len(stats)
    if n_labels > max_labels:
        raise ValueError(f"more than max_labels={max_labels} labels")
    totals = model.agg(
        F.sum(F.when(F.col("label") == ALL, F.col("n"))).alias("d"),
        F.countDistinct(F.when(F.col("word").isNotNull() & (F.col("word") != ALL) & (F.col("label") != ALL), F.col("word"))).alias("v"),
    ).first()
    n_docs = int(totals["d"] or 0)
    vocab = int(totals["v"] or 0)
    denom_prior = math.log(n_docs + n_labels) if (n_docs + n_labels) > 0 else 0.0
    label_lit = F.array(
        *[
            F.struct(
                F.lit(r["label"]).alias("label"),
                F.lit(math.log(r["docs"] + 1) - denom_prior).alias("prior"),
                F.lit(math.log(r["tokens"] + vocab) if r["tokens"] + vocab > 0 else 0.0).alias("log_den"),
            )
            for r in stats
        ]
    )
    doc_tokens = docs.select("doc_id", "tokens")
    lengths = doc_tokens.select("doc_id", F.size("tokens").alias("len"))
    base = lengths.select("doc_id", "len", F.explode(label_lit).alias("s")).select(
        "doc_id",
        F.col("s.label").alias("label"),
        (F.col("s.prior") - F.col("len") * F.col("s.log_den")).alias("part"),
    )
    doc_words = (
        doc_tokens.select("doc_id", F.explode("tokens").alias("word"))
        .groupBy("doc_id", "word")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    # One model row per word holds all its labels, so a word of a document is joined once.
    gains = F.collect_list(F.struct("label", F.log(F.col("n") + 1.0).alias("gain")))
    # Written down first: a common word's documents can then be spread over tasks.
    by_word = word_rows.groupBy("word").agg(gains.alias("gains")).checkpoint()
    shared = doc_words.join(by_word, "word").select("doc_id", "c", F.explode("gains").alias("g")).select(
        "doc_id", "g.label", (F.col("c") * F.col("g.gain")).alias("part")
    )
    scores = base.unionByName(shared).groupBy("doc_id", "label").agg(F.sum("part").alias("score"))
    best = scores.groupBy("doc_id").agg(F.min(F.struct((-F.col("score")).alias("neg"), F.col("label"))).alias("b"))
    return best.select("doc_id", F.col("b.label").alias("label"), (-F.col("b.neg")).alias("score"))


def classification_counts(judged: DataFrame, known_labels: DataFrame) -> DataFrame:
    """Per label: how many documents carry it, are predicted as it, and both.

    ``judged`` holds ``labels`` (the true ones, without repeats) and ``predicted`` of every document;
    ``known_labels`` (label) adds labels that no document has. Returns ``label, n, n_true, n_predicted, n_correct,
    accuracy``, where ``accuracy`` is the share of all documents on which truth and prediction agree.
    """
    n = judged.count()
    involved = F.array_distinct(F.concat("labels", F.filter(F.array("predicted"), lambda p: p.isNotNull())))
    each = judged.select("labels", "predicted", F.explode(involved).alias("label"))
    carries, predicted = F.array_contains("labels", F.col("label")), F.coalesce(F.col("predicted") == F.col("label"), F.lit(False))
    found = each.select("label", *[c.cast("long").alias(a) for a, c in (("t", carries), ("p", predicted), ("c", carries & predicted))])
    rest = known_labels.select("label", *[F.lit(0).cast("long").alias(a) for a in "tpc"])
    sums = found.unionByName(rest).groupBy("label").agg(F.sum("t").alias("n_true"), F.sum("p").alias("n_predicted"), F.sum("c").alias("n_correct"))
    agree = F.lit(n) - F.col("n_true") - F.col("n_predicted") + 2 * F.col("n_correct")
    return sums.select("label", F.lit(n).cast("long").alias("n"), "n_true", "n_predicted", "n_correct", (agree / F.lit(n or None)).cast("double").alias("accuracy"))
