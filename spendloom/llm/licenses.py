"""Detect the licence of every file in a directory tree, using only DataFrame operations.

Headers, licence files and candidate notices anywhere in a file are compared with templates by TF-IDF cosine
similarity. The vectors are sparse, one row per term, with the term as the join key. A file that declares no licence
inherits from the licence file in its nearest ancestor directory.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_prepend,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    max_by,
    regexp_extract,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from spendloom.functions.columns import with_optimizer_barrier, or_zero
from spendloom.llm import spdx
from spendloom.llm.columns import fingerprint, pack_columns, unpack_columns
from spendloom.llm.license_templates import (
    NAME,
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
    UNRECOGNISED,
)
from spendloom.llm.license_vectors import TemplateVectors
from spendloom.llm.license_wording import (
    CLAUSE_END,
    GRANT_PHRASE,
    normalize_wording,
    tokenize_text,
)
from spendloom.scaling.lookup import LookupTable
from spendloom.scaling.scratch import checkpoint_to_parquet

_LICENSE_FILE = (
    r"(?i)(^|/)((un)?licen[sc]e|copying)(-[a-z0-9.]+)?(\.(txt|md|rst|lesser))?$"
)

# A file header: a leading block comment, consecutive line comments, or a paragraph followed by a blank line.
_HEADER = (
    r"(?s)\A\uFEFF?(?:#![^\n]*+)?\s*+"
    r'(/\*.*?\*/|<!--.*?-->|""".*?"""|(?:[ \t]*+(?:#|//|--|;|%)[^\n]*+\n?)++|.*?(?=\n[ \t\r]*+\n))'
)

# Matches a licence grant or heading in normalized text, whether or not the licence has a template.
_GENERIC_LICENSE_PATTERN = rf"(?m)^license: \w|(?:{GRANT_PHRASE}|under\W+terms\W+of)(?:\W+\w+){{0,8}}?\W+(?:license|commons|cc|\w*pl)\b"
_DECLARATION_PREFILTER = r"(?i)under|licen[sc]e"

_COPYRIGHT = r"^\W*(?:©|copyright)"


def scan_licenses(
    files: DataFrame,
    *,
    templates: Sequence[Sequence[str]] = TEMPLATES,
    min_similarity: float = 0.7,
    min_coverage: float = 0.6,
    margin: float = 0.01,
    exhaustive: bool = False,
    path: str = "path",
    text: str = "text",
) -> DataFrame:
    """Add ``declared_license`` with its ``similarity``, and the effective ``license`` with its ``license_path``.

    ``templates`` are :class:`~spendloom.llm.license_templates.Template` or (licence, wording) pairs. A passage matches
    a template if it contains all required terms, covers ``min_coverage`` of its squared weight, and reaches a cosine
    of ``min_similarity``. A licence file must not be much longer than the template, as licences cite each other.

    A file's SPDX tags take precedence. Otherwise its most similar match is used, with any grant outranking "all rights
    reserved". The result is ``NOASSERTION``, which blocks inheritance, if another licence scores within ``margin``
    (including ties), or if a grant or a licence file matches no template. Negated grants are ignored.

    A passage is a window of the template's length, aligned on its cue. With ``exhaustive``, the prefilter is skipped
    and every window of that length around a cue is compared, which is equivalent to a full sliding-window search.

    Texts are searched in full. A null or empty text declares nothing, a null path inherits nothing, and ``license``
    is null where none applies. Rows with duplicate paths or texts each get a result.
    """
    vectors = TemplateVectors(templates)
    is_license_file = coalesce(col("path").rlike(_LICENSE_FILE), lit(False))
    packed = pack_columns(files, path=col(path), text=col(text))
    packed = packed.withColumn(
        "content",
        concat(fingerprint("text"), is_license_file.cast("string").cast("binary")),
    )
    may_declare = (
        lit(exhaustive)
        | is_license_file
        | col("text").rlike(f"{_DECLARATION_PREFILTER}|{vectors.pattern()}")
    )
    prefiltered = packed.filter(may_declare).select(
        "content", "text", is_license_file.alias("is_license_file")
    )
    candidates = checkpoint_to_parquet(
        _extract_candidates(prefiltered, vectors, exhaustive)
    )
    similarities = _match_licenses(candidates, vectors, min_similarity, min_coverage)
    matches = LookupTable(_resolve_declarations(candidates, similarities, margin))
    declared = matches.join(packed.drop("text"), ["content"], "left").withColumns(
        {
            "declared_license": coalesce(
                "declared_license", when(is_license_file, UNRECOGNISED)
            ),
            "directory": regexp_extract("path", r"(?s)^.*/", 0),
        }
    )
    inherited = _find_nearest_license_files(
        declared.select("directory").distinct(), declared.filter(is_license_file)
    )
    has_declaration = isnotnull("declared_license")
    resolved = inherited.join(declared, ["directory"], "left").withColumns(
        {
            "license": coalesce("declared_license", "nearest.declared_license"),
            "license_path": when(has_declaration, col("path")).otherwise(
                col("nearest.path")
            ),
        }
    )
    return unpack_columns(
        resolved, "declared_license", "similarity", "license", "license_path"
    )


def _extract_candidates(
    files: DataFrame, vectors: TemplateVectors, exhaustive: bool
) -> DataFrame:
    """Return each candidate ``content`` with its SPDX licence (``tagged``) or its ``passages`` and ``clauses``."""
    known_licenses = sorted({template.license for template in vectors.templates})
    tagged = spdx.extract_spdx_expression("text", known_licenses).alias("tagged")
    texts = with_optimizer_barrier(
        files.select(
            "content",
            "is_license_file",
            tagged,
            normalize_wording("text").alias("text"),
        )
    )
    texts = with_optimizer_barrier(texts.withColumn("words", tokenize_text("text")))

    def when_license_file(value: Column) -> Column:
        return when(col("is_license_file"), value)

    def join_tokens(token_arrays: Column) -> Column:
        distinct = array_distinct(
            transform(token_arrays, lambda words: array_join(words, " "))
        )
        return when(isnull("tagged"), F.filter(distinct, lambda passage: passage != ""))

    header_and_full_text = array(
        tokenize_text(regexp_extract("text", _HEADER, 1)),
        when_license_file(col("words")),
    )
    # Treat a licence file's name as an implicit "License" heading for its contents.
    with_heading = array(when_license_file(array_prepend("words", "license")))
    candidates = texts.select(
        "content",
        "tagged",
        when_license_file(size("words")).alias("to_explain"),
        col("text").rlike(_GENERIC_LICENSE_PATTERN).alias("grants"),
        join_tokens(
            concat(
                header_and_full_text, _extract_cue_windows(vectors.extents(exhaustive))
            )
        ).alias("passages"),
        join_tokens(concat(with_heading, _extract_clauses(vectors))).alias("clauses"),
    )
    is_candidate = (
        isnotnull("tagged") | col("grants") | (size("passages") + size("clauses") > 0)
    )
    return with_optimizer_barrier(candidates).filter(is_candidate)


def _extract_cue_windows(windows_by_cue: dict[str, list[list[int]]]) -> Column:
    """Extract the windows of ``words`` around each cue, shifting them inwards at the text boundaries."""
    window_map = _typed_literal(windows_by_cue, "map<string, array<array<int>>>")

    def get_spans(word: Column, index: Column) -> Column:
        def clamp_window(window: Column) -> Column:
            return array(
                greatest(least(index - window[0], size("words") - window[1]), lit(0)),
                window[1],
            )

        bigram = concat_ws(" ", word, get("words", index + 1))
        windows = flatten(array_compact(array(window_map[word], window_map[bigram])))
        return when(
            word.isin(sorted({cue.split()[0] for cue in windows_by_cue})),
            transform(windows, clamp_window),
        )

    spans = flatten(array_compact(transform("words", get_spans)))
    return transform(spans, lambda span: F.slice("words", span[0] + 1, span[1]))


def _extract_clauses(vectors: TemplateVectors) -> Column:
    """Tokenize each clause of ``text`` that could be a licence name, including suffixes of copyright clauses."""
    names = (
        words
        for template, words in zip(vectors.templates, vectors.words)
        if template.kind == NAME
    )
    max_length = max(map(len, names), default=1)

    def extract_candidate_names(clause: Column) -> Column:
        def get_suffixes(words: Column) -> Column:
            min_length = when(clause.rlike(_COPYRIGHT), 1).otherwise(size(words))
            lengths = F.filter(
                sequence(lit(1), lit(max_length)),
                lambda n: n.between(min_length, size(words)),
            )
            return transform(lengths, lambda length: F.slice(words, -length, length))

        return transform(array(tokenize_text(clause)), get_suffixes)[0]

    candidate_clauses = F.filter(
        split("text", CLAUSE_END), lambda clause: clause.rlike(vectors.pattern(NAME))
    )
    return flatten(transform(candidate_clauses, extract_candidate_names))


def _match_licenses(
    candidates: DataFrame,
    vectors: TemplateVectors,
    min_similarity: float,
    min_coverage: float,
) -> DataFrame:
    """Return one row per ``content`` and matching ``license``. Passages are deduplicated before comparison."""
    spark = candidates.sparkSession
    passages, clauses = (
        candidates.select(
            "content",
            "to_explain",
            lit(is_clause).alias("is_clause"),
            explode(name).alias("text"),
        )
        for name, is_clause in (("passages", False), ("clauses", True))
    )
    passages = passages.union(clauses).withColumn("passage", fingerprint("text"))
    schema = (
        "template int, license string, is_name boolean, n_required int, explains double"
    )
    is_match = (col("similarity") >= min_similarity) & (col("coverage") >= min_coverage)
    scored = _table(spark, vectors.template_rows(), schema).join(
        _compute_cosine_similarities(passages, vectors), ["template"]
    )
    matches = LookupTable(
        scored.filter(is_match & (col("found_required") == col("n_required")))
    )
    is_standalone = col("is_clause") & (col("similarity") == 1)
    return (
        matches.join(passages, ["passage"])
        .filter(
            (~col("is_name") | is_standalone)
            & coalesce(col("to_explain") <= col("explains"), lit(True))
        )
        .groupBy("content", "license")
        .agg(F.max("similarity").alias("similarity"))
    )


def _compute_cosine_similarities(
    passages: DataFrame, vectors: TemplateVectors
) -> DataFrame:
    """Compute ``similarity`` and ``coverage`` for each ``passage`` and ``template`` that share a term."""
    schema = "term string, idf double, templates array<struct<template int, weight double, required boolean>>"
    template_terms = _table(passages.sparkSession, vectors.term_rows(), schema)
    tokenized = with_optimizer_barrier(
        passages.select("passage", "text")
        .distinct()
        .withColumn("words", split("text", " "))
    )
    bigrams = transform(
        "words", lambda word, index: concat(word, lit(" "), get("words", index + 1))
    )
    terms = tokenized.select(
        "passage", explode(concat("words", array_compact(bigrams))).alias("term")
    )
    counts = terms.repartition("passage").groupBy("passage", "term").count()
    # Out-of-vocabulary terms get the minimum IDF, so a copyright holder's name barely lowers a notice's similarity.
    tf_idf = (1 + log("count")) * coalesce("idf", lit(1.0))
    norm = sqrt(F.sum(tf_idf * tf_idf).over(Window.partitionBy("passage")))
    return (
        template_terms.join(counts, ["term"], "left")
        .withColumn("own_weight", tf_idf / norm)
        .select("passage", "own_weight", inline("templates"))
        .groupBy("passage", "template")
        .agg(
            F.round(F.sum(col("own_weight") * col("weight")), 9).alias("similarity"),
            F.round(F.sum(col("weight") * col("weight")), 9).alias("coverage"),
            count_if("required").alias("found_required"),
        )
    )


def _resolve_declarations(
    candidates: DataFrame, similarities: DataFrame, margin: float
) -> DataFrame:
    """Resolve the licence of each ``content`` that declares one. Its matches are bounded by the number of licences."""
    is_grant = col("license") != ALL_RIGHTS_RESERVED
    ranked = similarities.groupBy("content").agg(
        sort_array(
            collect_list(when(is_grant, struct("similarity", "license"))), False
        ).alias("granted"),
        F.max(when(~is_grant, col("similarity"))).alias("reserved"),
    )
    best = get("granted", 0)
    similarity_gap = best["similarity"] - or_zero(get("granted", 1)["similarity"])

    def build_result(similarity: Column | float | None, name: Column | str) -> Column:
        return struct(
            lit(similarity).cast("double").alias("similarity"),
            lit(name).alias("declared_license"),
        )

    declaration = (
        when(col("tagged") != UNRECOGNISED, build_result(1.0, col("tagged")))
        .when(
            similarity_gap > margin, build_result(best["similarity"], best["license"])
        )
        .when(
            isnotnull("tagged") | best.isNotNull() | col("grants"),
            build_result(None, UNRECOGNISED),
        )
        .when(isnotnull("reserved"), build_result(col("reserved"), ALL_RIGHTS_RESERVED))
    )
    contents = (
        candidates.select("content", "tagged", "grants")
        .distinct()
        .join(ranked, "content", "left")
    )
    return (
        contents.withColumn("declared", declaration)
        .filter(isnotnull("declared"))
        .select("content", "declared.*")
    )


def _typed_literal(value: list | dict, data_type: str) -> Column:
    return from_json(lit(json.dumps(value)), data_type)


def _table(spark: SparkSession, rows: list[dict], schema: str) -> LookupTable:
    """Build a lookup table of template metadata from a single literal, so executors need no Python workers."""
    return LookupTable(
        spark.range(1, numPartitions=1).select(
            inline(_typed_literal(rows, f"array<struct<{schema}>>"))
        )
    )


def _find_nearest_license_files(
    directories: DataFrame, license_files: DataFrame
) -> LookupTable:
    """Map each ``directory`` to the ``nearest`` licence file in it or an ancestor. The root is the empty string."""
    best_file = F.min(
        struct(isnull("similarity"), -col("similarity"), "declared_license", "path")
    ).alias("file")
    licensed_dirs = LookupTable(
        license_files.groupBy(col("directory").alias("ancestor")).agg(best_file)
    )
    depths = sequence(lit(0), size(split("directory", "/")) - 1)
    ancestors = transform(
        depths,
        lambda depth: when(depth == 0, "").otherwise(
            concat(
                call_function("substring_index", col("directory"), lit("/"), depth),
                lit("/"),
            )
        ),
    )
    dir_ancestors = directories.filter(isnotnull("directory")).withColumn(
        "ancestor", explode(ancestors)
    )
    nearest = max_by("file", F.length("ancestor")).alias("nearest")
    return LookupTable(
        licensed_dirs.join(dir_ancestors, ["ancestor"])
        .groupBy("directory")
        .agg(nearest)
    )
