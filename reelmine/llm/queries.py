"""Predefined queries over a directory containing the ``documents`` and ``pages`` tables.

Each query applies one operator to a full table and returns results for every row, with checksums
in place of large outputs. Where DuckDB can compute all or part of a result, the reference SQL
follows the query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.llm.alignment import align_documents
from reelmine.llm.columns import lower_hex, text_or_empty
from reelmine.llm.exact_dedup import DigestIndex
from reelmine.llm.html_extraction import extract_main_text
from reelmine.llm.licenses import LICENSE_NAMES, scan_licenses
from reelmine.llm.lm_scoring import score_documents
from reelmine.llm.mixing import Mixture, assign_cyclic_weights, plan_mix
from reelmine.llm.packing import pack_documents
from reelmine.llm.quality import assess_quality
from reelmine.llm.sharding import shard_documents, text_key, text_size
from reelmine.llm.simhash import find_near_duplicate_groups
from reelmine.llm.token_links import summarize_alignments
from reelmine.llm.token_pairs import TokenizerPair
from reelmine.llm.token_store import read_tokens, write_tokens
from reelmine.llm.tokens import Vocabulary
from reelmine.llm.url_filter import UrlList, classify_urls
from reelmine.plans.scratch import materialize, new_scratch_path
from reelmine.sources.tables import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 2048
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
#: Allow and block rules for the crawl, keyed by host suffix and path prefix.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the ``documents`` table (``doc_id, text, lang, source, n_chars``)."""
    return spark.read.parquet(table_path(sf_dir, "documents"))


def build_default_mixture(docs: DataFrame) -> Mixture:
    """Build a mixture with cyclic source weights 3, 1, 2.

    The budget is 150% of the corpus size, and each source is capped at two epochs.
    """
    return Mixture(
        assign_cyclic_weights(docs, (3, 1, 2)), budget=1.5, max_epochs=2, seed=42
    )


def pack_with_defaults(docs: DataFrame, with_ids: bool = True) -> DataFrame:
    """Pack documents into 2,048-token sequences, using 0 as the end-of-document token id."""
    vocabulary = Vocabulary.load(TOKENIZER_FILE, end_id=0)
    return pack_documents(docs, vocabulary, SEQUENCE_TOKENS, with_ids=with_ids)


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate such as menus, notices and comments."""
    pages = extract_main_text(spark.read.parquet(table_path(sf_dir, "pages")))
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect the licenses mentioned in each document.

    The ``base`` columns cover only exact name matches for the four common license families.
    ``labels`` also includes other notices and fuzzy matches, except those contained in a longer
    match. ``score`` is the best match score, or 0 if there are no matches.
    """

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    matches = F.col("matches")
    names = [notice.phrase for notice in LICENSE_NAMES]
    base_matches = F.filter(
        matches, lambda match: (match.edits == 0) & match.phrase.isin(names)
    )
    return scan_licenses(read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["word"]).alias("first_word"),
        F.array_max(base_matches["word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(
            F.concat(base_matches, F.filter(matches, lambda match: ~match.is_part))
        ).alias("labels"),
        F.coalesce(F.array_max(matches["score"]), F.lit(0.0)).alias("score"),
        F.to_json(matches).alias("spans"),
    )


EXACT_LICENSE_NAMES_SQL = r"""
WITH names(label, phrase) AS (
    VALUES ('gpl', ['gnu', 'general', 'public', 'license']), ('apache', ['apache', 'license']),
           ('cc-by', ['cc', 'by']), ('mit', ['mit', 'license'])
), split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), ahead AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS words
    FROM placed
), found AS (
    SELECT doc_id, place, label FROM ahead JOIN names ON words[1:len(phrase)] = phrase
)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base, min(place) AS first_word,
       max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN found USING (doc_id) GROUP BY doc_id
"""


def exact_duplicates(
    spark: SparkSession, sf_dir: str, index: str | None = None
) -> DataFrame:
    """Map each document to the one kept by exact deduplication: the largest id with the same text.

    If ``index`` is given, digests are persisted in that directory and later runs are deduplicated
    against them.
    """
    digest_index = DigestIndex(spark, index or new_scratch_path(spark, "digests"))
    return digest_index.add(read_documents(spark, sf_dir)).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower_hex("digest").alias("text_sha256"),
    )


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document piece after packing to minimize the sequence count."""
    return pack_with_defaults(read_documents(spark, sf_dir), with_ids=False)


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return whether each document passes the quality filters, with the underlying metrics."""
    return assess_quality(read_documents(spark, sf_dir)).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_removed_lines",
        "removed_chars",
        "array_join(failed_rules, ',') AS failed_rules",
    )


TEXT_FIGURES_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS words
    FROM placed
), twice AS (
    SELECT doc_id, place FROM windows WHERE len(words) = 8
    QUALIFY count(*) OVER (PARTITION BY doc_id, words) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS covered FROM twice) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words sampled from each document by the default mixture, including repeats."""
    docs = read_documents(spark, sf_dir)
    return plan_mix(docs, build_default_mixture(docs)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def balanced_shards(spark: SparkSession, sf_dir: str, n_shards: int = 8) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by size in bytes.

    Adding a shard moves the boundaries, so assignments are not stable and ``grown_shard`` is null.
    """
    doc_stats = read_documents(spark, sf_dir).select(
        "doc_id",
        text_key().alias("key"),
        text_size().alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
    )
    sharded = shard_documents(
        materialize(doc_stats), n_shards, key=F.col("key"), size=F.col("size")
    )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_documents(spark, sf_dir), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return groups.withColumn("fingerprint", F.lpad(lower_hex("fingerprint"), 16, "0"))


def backoff_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram backoff language model."""
    return score_documents(read_documents(spark, sf_dir), order=3, backoff=0.4)


BACKOFF_SCORES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS w1, unnest(range(len(words))) AS place FROM split
), ngrams AS (
    SELECT *, lag(w1) OVER doc || ' ' || w1 AS w2,
           lag(w1, 2) OVER doc || ' ' || lag(w1) OVER doc || ' ' || w1 AS w3
    FROM placed WINDOW doc AS (PARTITION BY doc_id ORDER BY place)
), elsewhere AS (
    SELECT doc_id, place,
           greatest(count(*) OVER () - count(*) OVER (PARTITION BY doc_id), 1) AS c0,
           count(w1) OVER (PARTITION BY w1) - count(w1) OVER (PARTITION BY w1, doc_id) AS c1,
           count(w2) OVER (PARTITION BY w2) - count(w2) OVER (PARTITION BY w2, doc_id) AS c2,
           count(w3) OVER (PARTITION BY w3) - count(w3) OVER (PARTITION BY w3, doc_id) AS c3
    FROM ngrams
), scored AS (
    SELECT doc_id, c1 = 0 AS is_unseen,
           least(place + 1, 3) - sign(c1) - sign(c2) - sign(c3) AS backoffs,
           CASE WHEN c3 > 0 THEN c3 / lag(c2) OVER doc WHEN c2 > 0 THEN c2 / lag(c1) OVER doc
                ELSE greatest(c1, 1) / c0 END AS ratio
    FROM elsewhere WINDOW doc AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(ratio) AS n_words, count(*) FILTER (is_unseen) AS n_unseen,
       coalesce(sum(backoffs), 0)::BIGINT AS n_backoffs,
       coalesce(fsum(log10(ratio) + backoffs * log10(0.4)), 0) AS log10_score,
       pow(10, -log10_score / nullif(n_words, 0)) AS perplexity
FROM split LEFT JOIN scored USING (doc_id) GROUP BY doc_id
"""


def stored_tokens(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents to seekable token files (end-of-document id 2) and read them back."""
    output_dir = output or new_scratch_path(spark, "tokens")
    write_tokens(
        read_documents(spark, sf_dir),
        Vocabulary.load(TOKENIZER_FILE, end_id=2),
        output_dir,
    )
    return read_tokens(spark, output_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )


def url_verdicts(
    spark: SparkSession, sf_dir: str, blocklist: str | None = None
) -> DataFrame:
    """Classify each page's URL against ``URL_RULES``.

    ``blocklist`` is the path to a Parquet table whose ``url`` column lists more pages to block.
    """
    blocked_urls = spark.read.parquet(blocklist) if blocklist else None
    pages = spark.read.parquet(table_path(sf_dir, "pages")).select("page_id", "url")
    return classify_urls(pages, UrlList.of(spark, URL_RULES, blocked_urls)).select(
        "page_id", "host", "path", "rule", "verdict", "canonical_url", "listed_as"
    )


FITTING_URL_RULES_SQL = """
WITH rules(domain, start) AS (
    VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'), ('com', '/fr/'),
           ('com', '/de/')
), parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, arg_max(domain || start, length(domain || start)) AS rule
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, start)
GROUP BY ALL
"""


def token_alignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the alignment between each document's byte-level and SentencePiece tokens."""
    tokenizers = TokenizerPair.load(TOKENIZER_FILE, PIECE_MODEL_FILE)
    return summarize_alignments(
        align_documents(read_documents(spark, sf_dir), tokenizers), tokenizers.sizes
    )
