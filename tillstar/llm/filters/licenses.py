"""Detect the licence of each file in a set of directory trees, using only Spark SQL.

Candidate notices are extracted from anywhere in a file: each line with enough template terms to be
a possible match, each sentence of such a line, and each block of adjacent such lines. The full text
of a licence file is also a candidate. Each notice is converted to a sparse TF-IDF vector of unigrams
and bigrams, and the file is assigned the licence of the template with the highest cosine similarity.
A file without a recognised notice inherits from the nearest ancestor directory with a licence file.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.core.frames import require_columns
from tillstar.llm.filters.license_templates import LICENSE_TEMPLATES, RIGHTS_RESERVED
from tillstar.llm.support.documents import sanitize_text
from tillstar.llm.support.scratch import Store, scratch_tables, stored
from tillstar.operators.relational.lookups import Lookup, lookup, lookup_all

# Assigned to a licence file that matches no template. It still overrides ancestor licences.
UNRECOGNISED = "NOASSERTION"
MIN_COSINE = 0.5

_LICENSE_FILE_PATTERN = r"(?i)(^|/)((un)?licen[cs]e|copying|copyright)([-_][^/.]*(\.[0-9]+)*)?(\.(txt|md|rst))?$"
_WORD_PATTERN = r"\p{L}+|\p{N}+(?:\.\p{N}+)*"
_SENTENCE_END_PATTERN = r"[.!?;]\s+(?=\p{L})"
# The squared sublinear term frequency, (1 + ln n) ** 2, is at most this constant times n.
_MAX_SQUARED_TF_PER_OCCURRENCE = 4 / math.e


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_cosine: float = MIN_COSINE
) -> DataFrame:
    """Return ``license``, ``origin``, ``cosine`` and ``license_path`` per (doc_id, path, text) row.

    Paths are slash-separated and should start with the repository name. ``origin`` is
    "license_file", "header", "inherited" or "none"; for "none" the other three columns are null.
    ``templates`` has ``license`` and ``text`` columns and defaults to the built-in notices.

    A null or empty text has no header, and a null path has no directories. "All rights reserved"
    often precedes a licence grant, so it applies only if the file matches no other licence. Cosine
    ties are broken by licence name. If a directory has several licence files, the best match is
    used, with ties broken by path. Duplicate rows get identical results, ``doc_id`` is passed
    through even if null, and other columns are ignored.
    """
    require_columns(files, ["doc_id", "path", "text"])
    spark = files.sparkSession
    if templates is None:
        default_templates = F.array(
            *[F.struct(*map(F.lit, template)) for template in LICENSE_TEMPLATES]
        )
        templates = spark.tvf.inline(default_templates).toDF("license", "text")
    with scratch_tables(spark, "license-notices") as store:
        index, oov_idf = _index_templates(templates, store)
        headers = store(_extract_headers(files, index, oov_idf, min_cosine))
        matches = store(
            _match_header_licenses(headers, index, oov_idf, min_cosine, store)
        )
        header_lookup = Lookup(matches, ["header_id"], "left")
        file_metadata = headers.drop("notices")
        dir_licenses = store(
            _find_directory_licenses(
                lookup_all(file_metadata.where("is_license_file"), header_lookup)
            )
        )
        inherited = store(
            _find_nearest_licensed_ancestors(
                file_metadata.select("directory").distinct(), dir_licenses, store
            )
        )
        joined = lookup_all(
            file_metadata, header_lookup, Lookup(inherited, ["directory"], "left")
        )
        return stored(
            joined.select("doc_id", "path", F.inline(F.array(_resolve_license()))),
            "licenses",
        )


def _extract_headers(
    files: DataFrame, index: DataFrame, oov_idf: float, min_cosine: float
) -> DataFrame:
    """Extract each file's directory and candidate ``notices``, hashed to a ``header_id`` if any."""
    path = F.col("path").cast("string")
    segments = F.filter(F.split(path, "/"), lambda segment: ~segment.isin("", "."))
    parsed_files = files.select(
        "doc_id",
        path.alias("path"),
        _path_prefix(segments, F.greatest(F.size(segments) - 1, F.lit(0))).alias(
            "directory"
        ),
        F.coalesce(path.rlike(_LICENSE_FILE_PATTERN), F.lit(False)).alias(
            "is_license_file"
        ),
        sanitize_text().alias("text"),
    )
    term_idfs = index.select("term", "rarity").collect()
    # Safe to inline in SQL: terms contain no quotes or backslashes, and the empty term never occurs.
    vocabulary_sql = ", ".join(
        f"'{term}'" for term in ["", *sorted(row.term for row in term_idfs)]
    )
    max_idf_ratio = max((row.rarity for row in term_idfs), default=0.0) / oov_idf
    with_lines = _with_candidate_lines(
        parsed_files, vocabulary_sql, max_idf_ratio, min_cosine
    )

    # In a line-wrapped notice, the words on either side of the break form a template bigram.
    # Merging on that condition excludes the unrelated lines around the notice.
    is_adjacent = "lines[i].number = lines[i - 1].number + 1"
    is_wrapped = f"{is_adjacent} AND concat(lines[i - 1].tail, ' ', lines[i].head) IN ({vocabulary_sql})"
    notices = F.concat(
        F.array(F.when(F.col("is_license_file"), F.lower("text"))),
        F.col("lines.line"),
        F.flatten(
            F.transform("lines.line", lambda line: F.split(line, _SENTENCE_END_PATTERN))
        ),
        _merge_consecutive_lines(is_adjacent),
        _merge_consecutive_lines(is_wrapped),
    )
    with_notices = with_lines.withColumn(
        "notices", F.array_distinct(F.array_compact(notices))
    )
    header_id = F.when(F.size("notices") > 0, F.unhex(F.md5(F.to_json("notices"))))
    return with_notices.drop("text", "lines").withColumn("header_id", header_id)


def _with_candidate_lines(
    texts: DataFrame, vocabulary_sql: str, max_idf_ratio: float, min_cosine: float
) -> DataFrame:
    """Add the ``lines`` that could reach ``min_cosine``; numbering skips lines without words.

    The squared cosine is bounded by the fraction of the line's squared norm that comes from template
    terms. ``max_idf_ratio`` is their highest IDF divided by the out-of-vocabulary (OOV) IDF.
    """

    def tokenize_line(line: Column) -> Column:
        return F.struct(line.alias("line"), _extract_words(line).alias("words"))

    def is_candidate(line: Column) -> Column:
        in_vocab_weight = (line["terms"] - F.size(line["others"])) * (
            _MAX_SQUARED_TF_PER_OCCURRENCE * max_idf_ratio**2
        )
        upper_bound = in_vocab_weight / (
            in_vocab_weight + F.size(F.array_distinct(line["others"]))
        )
        return upper_bound >= max(min_cosine, 0.0) ** 2

    tokenized_lines = F.transform(F.split(F.lower("text"), r"[\n\r]"), tokenize_line)
    line_features_sql = f"""transform(filter(lines, it -> size(it.words) > 0), (it, number) -> named_struct(
        'line', it.line, 'number', number, 'head', it.words[0], 'tail', element_at(it.words, -1),
        'terms', 2 * size(it.words) - 1,
        'others', filter({_unigrams_and_bigrams_sql("it.words")}, term -> term NOT IN ({vocabulary_sql}))))"""
    with_lines = texts.withColumn("lines", tokenized_lines)
    return with_lines.withColumn(
        "lines", F.filter(F.expr(line_features_sql), is_candidate)
    )


def _merge_consecutive_lines(continuation_sql: str) -> Column:
    """Concatenate each maximal run of ``lines`` in which line ``i`` continues the previous line."""
    boundaries_sql = f"""filter(
        sequence(0, size(lines)), i -> if(i = 0 OR i = size(lines), true, NOT ({continuation_sql})))"""
    runs_sql = """transform(slice(cuts, 2, size(cuts)), (cut, n) ->
        array_join(transform(slice(lines, cuts[n] + 1, cut - cuts[n]), it -> it.line), ' '))"""
    return F.expr(f"flatten(transform(array({boundaries_sql}), cuts -> {runs_sql}))")


def _path_prefix(segments: Column, depth: Column) -> Column:
    return F.array_join(F.slice(segments, 1, depth), "/")


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def _unigrams_and_bigrams_sql(words_sql: str) -> str:
    """Build SQL for the unigrams and bigrams of a word array; the last word's bigram is null."""
    bigrams_sql = f"transform({words_sql}, (word, i) -> concat(word, ' ', get({words_sql}, i + 1)))"
    return f"concat({words_sql}, {bigrams_sql})"


def _term_frequencies(texts: DataFrame, key: str, text: Column) -> DataFrame:
    """Return (key, term, frequency) for unigrams and bigrams, with sublinear (log) TF scaling."""
    tokenized = texts.select(key, _extract_words(text).alias("words"))
    terms = tokenized.selectExpr(
        key, f"explode({_unigrams_and_bigrams_sql('words')}) AS term"
    )
    grouped = terms.where("term IS NOT NULL").groupBy(key, "term")
    return grouped.agg((1 + F.log(F.count("*"))).alias("frequency"))


def _index_templates(templates: DataFrame, store: Store) -> tuple[DataFrame, float]:
    """Return the templates' inverted index (term, rarity, postings) and the out-of-vocabulary IDF.

    ``rarity`` is the IDF over the templates, so a notice's licence does not depend on the corpus.
    """
    unique_templates = (
        templates.select("license", sanitize_text().alias("text")).dropna().distinct()
    )
    unique_templates = unique_templates.withColumn(
        "template", F.struct("license", F.xxhash64("text").alias("wording"))
    )
    oov_idf = 1 + math.log(1 + unique_templates.count())
    term_freqs = _term_frequencies(unique_templates, "template", F.lower("text"))
    idf = oov_idf - F.log(1 + F.count("*").over(Window.partitionBy("term")))
    vectors = term_freqs.withColumn("rarity", idf).withColumn(
        "weight", F.expr("frequency * rarity")
    )
    l2_norm = F.sqrt(F.sum(F.col("weight") ** 2).over(Window.partitionBy("template")))
    by_term = vectors.withColumn("unit", F.col("weight") / l2_norm).groupBy(
        "term", "rarity"
    )
    postings = F.collect_list(F.struct("template", "unit")).alias("postings")
    return store(by_term.agg(postings)), oov_idf


def _match_header_licenses(
    headers: DataFrame,
    index: DataFrame,
    oov_idf: float,
    min_cosine: float,
    store: Store,
) -> DataFrame:
    """Return (header_id, license, cosine) for the best match among each header's notices."""
    unique_headers = (
        headers.where("header_id IS NOT NULL").select("header_id", "notices").distinct()
    )
    notices = unique_headers.select("header_id", F.explode("notices").alias("notice"))
    notices = store(notices.withColumn("notice_id", F.unhex(F.md5("notice"))))
    unique_notices = (
        notices.select("notice_id", "notice").repartition("notice_id").distinct()
    )
    matches = store(_find_similar_templates(unique_notices, index, oov_idf, min_cosine))
    by_header = lookup(notices.drop("notice"), matches, ["notice_id"]).groupBy(
        "header_id"
    )
    sort_key = F.struct(
        F.col("license") == RIGHTS_RESERVED, -F.col("cosine"), "license"
    )
    best_match = F.min_by(F.struct("license", "cosine"), sort_key).alias("best")
    return by_header.agg(best_match).select("header_id", "best.*")


def _find_similar_templates(
    notices: DataFrame, index: DataFrame, oov_idf: float, min_cosine: float
) -> DataFrame:
    """Return (notice_id, license, cosine) for each notice-template pair reaching ``min_cosine``."""
    term_freqs = _term_frequencies(notices, "notice_id", F.col("notice"))
    vectors = lookup(term_freqs, index, ["term"], "left").withColumn(
        "weight", F.col("frequency") * F.coalesce("rarity", F.lit(oov_idf))
    )
    l2_norm = F.sqrt(F.sum(F.col("weight") ** 2).over(Window.partitionBy("notice_id")))
    unit_vectors = vectors.withColumn("weight", F.col("weight") / l2_norm)
    weight_pairs = unit_vectors.select("notice_id", "weight", F.inline("postings"))
    similarities = weight_pairs.groupBy("notice_id", "template").agg(
        F.round(F.sum(F.col("weight") * F.col("unit")), 6).alias("cosine")
    )
    matches = similarities.where(F.col("cosine") >= min_cosine)
    return matches.select("notice_id", "template.license", "cosine")


def _find_directory_licenses(license_files: DataFrame) -> DataFrame:
    """Return (ancestor, grant) for each directory that contains a licence file."""
    license_name = F.coalesce("license", F.lit(UNRECOGNISED)).alias("license")
    sort_key = F.struct(-F.coalesce("cosine", F.lit(0.0)), "path", "license")
    best_match = F.min_by(F.struct(license_name, "cosine", "path"), sort_key).alias(
        "grant"
    )
    return license_files.groupBy(F.col("directory").alias("ancestor")).agg(best_match)


def _find_nearest_licensed_ancestors(
    directories: DataFrame, dir_licenses: DataFrame, store: Store
) -> DataFrame:
    """Return (directory, grant) from each directory's nearest licensed ancestor, including itself."""
    segments = F.split("directory", "/")
    depths = F.sequence(F.lit(0), F.size(segments))
    prefixes = F.transform(depths, lambda depth: _path_prefix(segments, depth))
    ancestors = store(directories.dropna().withColumn("ancestor", F.explode(prefixes)))
    by_directory = lookup(ancestors, dir_licenses, ["ancestor"]).groupBy("directory")
    return by_directory.agg(F.max_by("grant", F.length("ancestor")).alias("grant"))


def _resolve_license() -> Column:
    def build_result(
        origin: str, license_name: Column, cosine: Column, path: Column
    ) -> Column:
        return F.struct(
            license_name.alias("license"),
            F.lit(origin).alias("origin"),
            cosine.alias("cosine"),
            path.alias("license_path"),
        )

    file_cols = (
        F.coalesce("license", F.lit(UNRECOGNISED)),
        F.col("cosine"),
        F.col("path"),
    )
    inherited_cols = F.col("grant.license"), F.col("grant.cosine"), F.col("grant.path")
    return (
        F.when(F.col("is_license_file"), build_result("license_file", *file_cols))
        .when(F.col("license").isNotNull(), build_result("header", *file_cols))
        .when(F.col("grant").isNotNull(), build_result("inherited", *inherited_cols))
        .otherwise(build_result("none", *inherited_cols))
    )
