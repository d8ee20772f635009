"""Score document toxicity from the clauses matched by `martkit.llm.clause_grammar`.

The grammar works without training. Labels add two things: extra insults, as whole words or stems,
and a logistic regression that maps a document's total clause weight to a probability. Both are
learned from counts aggregated over all labelled documents.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    count,
    exp,
    expr,
    lit,
    log1p,
    sha2,
    struct,
    unhex,
    when,
)

from martkit.llm.blocks import (
    ALPHANUMERIC,
    TokenizedBlock,
    block_slices,
    build_byte_mask,
    build_list_array,
    map_texts,
    readable,
    sum_counts_by_key,
)
from martkit.llm.clause_grammar import (
    INSULT,
    WORD_TO_SYMBOL,
    OTHER,
    PAUSE,
    VIOLENCE,
    WORD_CLASSES,
    Transducer,
    build_abuse_grammar,
)
from martkit.llm.documents import join_labels, unpack_row
from martkit.scratch import broadcast_if_small, scratch_table

# A pattern is a whole word, or a stem of one of these lengths followed by "*".
STEM_LENGTHS = range(3, 9)
# Maximum number of patterns shipped to every task. A larger lexicon is joined as a table instead.
MAX_PATTERNS = 50_000
# Minimum toxic document count and precision for a pattern to be a candidate insult.
MIN_TOXIC_DOCUMENTS, MIN_PRECISION = 2, 0.5
# A stem is accepted if at least this many of its words are candidate insults on their own.
MIN_STEM_WORDS = 4
# The clause weight that doubles the odds of an untrained model.
WEIGHT_UNIT = 0.02
DEFAULT_COEFFICIENTS = (float(np.log(WEIGHT_UNIT)), 1.0, 0.0)
# L2 regularization strength. Keeps the coefficients near the defaults when labels are scarce.
COEFFICIENT_PRIOR = 0.05

CLAUSE_ENDS = build_byte_mask(rb"[.!?;\n]")
PAUSE_MARKS = build_byte_mask(rb"[,:]")
# Latin-1 symbols and general punctuation, which byte-level tokenization would treat as letters.
_UNICODE_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}]"
_CLAUSE_ARROW_TYPE = pa.struct([("clause", pa.string()), ("weight", pa.float64())])
_ANALYSIS_SCHEMA = (
    "struct<n_words: bigint, clauses: array<struct<clause: string, weight: double>>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Learned `insults` (pattern to weight) and logistic regression coefficients (`curve`).

    A lexicon too large to ship to each task is stored as a DataFrame of `pattern` and `weight`.
    """

    insults: Mapping[str, float] | DataFrame = field(default_factory=dict)
    curve: tuple[float, ...] = DEFAULT_COEFFICIENTS


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Add a `score` from 0 to 1, and the matched `clauses` with their weights, to every row.

    Only the text is used. Texts with no matching clause, including null and empty ones, get the
    model's base score. Clauses are returned as lowercased words.
    """
    analyzed = _analyze_docs(docs, model.insults)
    margin = sum(
        coef * feature for coef, feature in zip(model.curve, _regression_features())
    )
    return unpack_row(
        analyzed, score=1 / (1 + exp(-margin)), clauses=col("reading.clauses")
    )


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_patterns: int = MAX_PATTERNS
) -> ToxicityModel:
    """Train on all documents that `labels` (`doc_id`, `label`) marks toxic (1) or clean (0).

    The model keeps every learned insult: in memory for up to `max_patterns`, otherwise as a table
    in the shared checkpoint directory. Scores are the same either way. Returns the untrained model
    if there are no usable labels. Duplicate rows count once per occurrence.
    """
    labelled = join_labels(docs, labels)
    model = ToxicityModel(_learn_insults(labelled, max_patterns))
    # Rounded log features have low cardinality, so the collected result does not grow with the data.
    features = array(
        *(F.round(feature, 1) for feature in _regression_features())
    ).alias("terms")
    analyzed = _analyze_docs(labelled.select("label", "text"), model.insults)
    binned_counts = (
        analyzed.groupBy(features).agg(count("*"), F.sum("row.label")).collect()
    )
    return (
        replace(model, curve=_fit_logistic_regression(sorted(binned_counts)))
        if binned_counts
        else model
    )


def _tokenize(texts: pa.Array) -> TokenizedBlock:
    normalized = pc.replace_substring_regex(pc.utf8_lower(texts), "n['’]t\\b", " not")
    return TokenizedBlock(
        pc.replace_substring_regex(normalized, _UNICODE_PUNCTUATION, " "), ALPHANUMERIC
    )


def _iter_word_patterns(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the patterns matching each word, most general first. Built-in words are not stemmed."""
    lengths = pc.if_else(
        pc.is_in(words, pa.array(list(WORD_TO_SYMBOL))), 0, pc.utf8_length(words)
    )
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), "*", ""
        )
        yield pc.if_else(pc.greater(lengths, length), stems, None)
    yield words


def _analyze_docs(
    docs: DataFrame, insults: Mapping[str, float] | DataFrame
) -> DataFrame:
    """Return the input columns as a `row` struct, and each text's analysis as `reading`."""
    if isinstance(insults, DataFrame):
        return _analyze_docs_with_join(docs, insults)
    analysis = map_texts(
        _make_analyzer(insults, build_abuse_grammar()), _ANALYSIS_SCHEMA
    )
    return docs.select(struct("*").alias("row"), analysis.alias("reading"))


def _analyze_docs_with_join(docs: DataFrame, insults: DataFrame) -> DataFrame:
    """Join each text to the insults it contains, so a task holds only one block's insults."""
    digest = unhex(sha2(readable("text"), 256)).alias("digest")
    grammar = build_abuse_grammar()
    matched_insults = (
        docs.select(
            digest, map_texts(_list_patterns, "array<string>").alias("patterns")
        )
        .selectExpr("digest", "explode(patterns) AS pattern")
        .join(broadcast_if_small(insults), "pattern")
        .groupBy("digest")
        .agg(expr("collect_set(struct(pattern, weight)) AS insults"))
    )

    @arrow_udf(_ANALYSIS_SCHEMA)
    def analyze(texts: pa.Array, patterns: pa.Array, weights: pa.Array) -> pa.Array:
        results = []
        for rows in block_slices(texts):
            block_insults = zip(
                patterns[rows].flatten().to_pylist(),
                weights[rows].flatten().to_pylist(),
            )
            results.append(_make_analyzer(dict(block_insults), grammar)(texts[rows]))
        return pa.concat_arrays(results)

    analysis = analyze.asNondeterministic()(
        readable("row.text"), "insults.pattern", "insults.weight"
    )
    return (
        docs.select(digest, struct("*").alias("row"))
        .join(broadcast_if_small(matched_insults), "digest", "left")
        .select("row", analysis.alias("reading"))
    )


def _make_analyzer(
    insults: Mapping[str, float], grammar: Transducer
) -> Callable[[pa.Array], pa.Array]:
    """Build a function that returns each text's word count and the clauses matched by `grammar`."""
    pattern_weights = dict.fromkeys(WORD_TO_SYMBOL, 1.0) | dict(insults)
    lexicon = {
        key: (WORD_TO_SYMBOL.get(key, INSULT), weight)
        for key, weight in pattern_weights.items()
    }
    vocabulary = pa.array(list(lexicon))
    symbols, weights = map(np.array, zip(*lexicon.values(), (OTHER, 0.0), (PAUSE, 0.0)))
    other_id = len(vocabulary)
    pause_id = len(vocabulary) + 1
    is_trigger = np.isin(symbols, [INSULT, VIOLENCE])

    def analyze(texts: pa.Array) -> pa.Array:
        words = _tokenize(texts)
        distinct_words, indices = words.distinct()
        matches = [
            pc.index_in(patterns, vocabulary)
            for patterns in _iter_word_patterns(distinct_words)
        ]
        token_ids = pc.coalesce(*reversed(matches), other_id).to_numpy()[indices]
        starts, ends = _find_enclosing_clauses(
            words, np.flatnonzero(is_trigger[token_ids])
        )
        pauses = _next_word_indices(words, PAUSE_MARKS)
        ids_with_pauses = np.insert(token_ids, pauses, pause_id)
        shifted_bounds = (
            bounds + np.searchsorted(pauses, bounds) for bounds in (starts, ends)
        )
        spans = (ids_with_pauses[start:end] for start, end in zip(*shifted_bounds))
        clause_weights = (
            grammar.weigh(symbols[span].tolist(), weights[span].tolist())
            for span in spans
        )
        clauses = pa.array(
            list(zip(words.phrases(starts, ends), clause_weights)), _CLAUSE_ARROW_TYPE
        )
        clauses_by_text = build_list_array(clauses, words.owners[starts], len(texts))
        return pa.StructArray.from_arrays(
            [words.counts, clauses_by_text], ["n_words", "clauses"]
        )

    return analyze


def _next_word_indices(words: TokenizedBlock, byte_mask: bytes) -> np.ndarray:
    """Return the index of the next word after each byte that matches `byte_mask`."""
    offsets = np.flatnonzero(np.frombuffer(words.data.translate(byte_mask), bool))
    return np.searchsorted(words.starts, offsets)


def _find_enclosing_clauses(
    words: TokenizedBlock, word_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end word indices of the clauses that contain `word_indices`."""
    bounds = np.union1d(_next_word_indices(words, CLAUSE_ENDS), words.bounds)
    end_indices = np.unique(np.searchsorted(bounds, word_indices, side="right"))
    return bounds[end_indices - 1], bounds[end_indices]


def _regression_features() -> list[Column]:
    """Return the intercept, log clause weight and log length, since long texts match by chance."""
    weight = expr(
        "aggregate(reading.clauses.weight, 0D, (total, weight) -> total + weight)"
    )
    log_length = when(weight > 0, log1p("reading.n_words")).otherwise(0.0)
    return [lit(1.0), log1p(weight / WEIGHT_UNIT), log_length]


def _fit_logistic_regression(
    binned_counts: list[tuple[list[float], int, int]],
) -> tuple[float, ...]:
    """Fit a logistic regression to binned counts using Newton's method with a bounded step size."""
    features, doc_counts, toxic_counts = map(np.array, zip(*binned_counts))
    coefs = np.array(DEFAULT_COEFFICIENTS)
    for _ in range(100):
        probs = np.exp(-np.logaddexp(0, -features @ coefs))
        gradient = features.T @ (
            doc_counts * probs - toxic_counts
        ) + COEFFICIENT_PRIOR * (coefs - DEFAULT_COEFFICIENTS)
        hessian = features.T * (doc_counts * probs * (1 - probs)) @ features
        step = np.linalg.solve(
            hessian + COEFFICIENT_PRIOR * np.eye(len(coefs)), gradient
        )
        coefs -= step / max(1.0, np.abs(features @ step).max() / 2)
    return tuple(coefs.tolist())


def _iter_text_patterns(
    texts: pa.Array,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """For each pattern type, yield its vocabulary and the distinct (text, pattern) index pairs."""
    words = _tokenize(texts)
    distinct_words, indices = words.distinct()
    for patterns in _iter_word_patterns(distinct_words):
        encoded = patterns.dictionary_encode()
        pattern_ids = encoded.indices.fill_null(-1).to_numpy()[indices]
        pairs = np.sort((words.owners << 32 | pattern_ids)[pattern_ids >= 0])
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        yield encoded.dictionary, pairs >> 32, pairs & 0xFFFFFFFF


def _list_patterns(texts: pa.Array) -> pa.Array:
    by_type = [
        (vocabulary.take(ids), text_indices)
        for vocabulary, text_indices, ids in _iter_text_patterns(texts)
    ]
    patterns, text_indices = zip(*by_type)
    text_indices = np.concatenate(text_indices)
    order = np.argsort(text_indices, kind="stable")
    return build_list_array(
        pa.concat_arrays(patterns).take(order), text_indices[order], len(texts)
    )


def _count_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = []
        for rows in block_slices(batch["text"]):
            is_toxic = batch["label"][rows].to_numpy() == 1
            for vocabulary, text_indices, pattern_ids in _iter_text_patterns(
                batch["text"][rows]
            ):
                doc_counts = np.bincount(pattern_ids, minlength=len(vocabulary))
                toxic_counts = np.bincount(
                    pattern_ids[is_toxic[text_indices]], minlength=len(vocabulary)
                )
                counts.append(
                    pa.table(
                        {
                            "pattern": vocabulary,
                            "documents": doc_counts,
                            "toxic": toxic_counts,
                        }
                    )
                )
        yield from sum_counts_by_key(counts)


def _learn_insults(
    labelled: DataFrame, max_patterns: int
) -> dict[str, float] | DataFrame:
    """Learn the patterns that predict toxicity, each weighted by its smoothed precision.

    Many rare words occur only in toxic documents by chance, especially when those are duplicated.
    A pattern must therefore be the most predictive one in some toxic document, or a stem shared by
    several predictive words. Accepting a stem also adds its observed words. Like the built-in
    insults, each of those gets its own weight, which may be low.
    """
    base_rate = labelled.agg(avg("label")).first()[0]
    if base_rate in (None, 0, 1):
        return {}
    counts = scratch_table(
        labelled.select(readable("text").alias("text"), "label")
        .mapInArrow(_count_patterns, "pattern string, documents bigint, toxic bigint")
        .groupBy("pattern")
        .agg(expr("sum(documents) AS documents"), expr("sum(toxic) AS toxic"))
        .filter(f"documents >= {MIN_TOXIC_DOCUMENTS}")
        .withColumn("precision", (col("toxic") + base_rate) / (col("documents") + 1))
    )
    # The log-likelihood ratio of a pattern's own rate against the base rate.
    llr_sql = f"""toxic * ln(precision / {base_rate}D)
        + (documents - toxic) * ln((1 - precision) / {1 - base_rate}D) AS telling"""
    precision_threshold = base_rate + MIN_PRECISION * (1 - base_rate)
    candidates = counts.filter(
        f"toxic >= {MIN_TOXIC_DOCUMENTS} AND precision >= {precision_threshold}D"
    )
    top_patterns = (
        labelled.filter("label = 1")
        .select("doc", map_texts(_list_patterns, "array<string>").alias("patterns"))
        .selectExpr("doc", "explode(patterns) AS pattern")
        .join(broadcast_if_small(candidates.selectExpr("pattern", llr_sql)), "pattern")
        .groupBy("doc")
        .agg(expr("max(struct(telling, length(pattern), pattern)).pattern AS parent"))
    )
    shared_stems = (
        _add_parent_patterns(candidates)
        .groupBy("parent")
        .count()
        .filter(f"count > {MIN_STEM_WORDS}")
    )
    shared_stems = shared_stems.join(candidates, expr("parent = pattern"), "left_semi")
    builtin_insults = counts.filter(
        col("pattern").isin(*WORD_CLASSES[INSULT].split())
    ).select("pattern")
    accepted = (
        top_patterns.select("parent")
        .union(shared_stems.select("parent"))
        .union(builtin_insults)
    )
    insults = scratch_table(
        _add_parent_patterns(counts)
        .join(broadcast_if_small(accepted.distinct()), "parent", "left_semi")
        .selectExpr("pattern", "precision AS weight")
        .distinct()
    )
    return dict(insults.collect()) if insults.count() <= max_patterns else insults


def _add_parent_patterns(patterns: DataFrame) -> DataFrame:
    """Explode each `pattern` into one row per `parent`: itself and, for a whole word, its stems."""
    stems_sql = ", ".join(f"left(pattern, {length}) || '*'" for length in STEM_LENGTHS)
    parents_sql = (
        f"if(endswith(pattern, '*'), array(pattern), array(pattern, {stems_sql}))"
    )
    exploded = patterns.selectExpr("*", f"explode({parents_sql}) AS parent")
    return exploded.filter("length(parent) <= length(pattern)")
