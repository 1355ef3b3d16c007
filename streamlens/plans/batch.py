"""Batch reports over the landed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.messages import CONTROL_MEMBER, CONTROL_SUBSTRING
from streamlens.functions.text import matches_terms, mentioned_accounts
from streamlens.operators import delimited, documents, explore, graph, hashtags, language, messages
from streamlens.operators.ranking import top_k, with_positions
from streamlens.schemas import MESSAGE_COORDINATES
from streamlens.session import checkpoint_root, prepare
from streamlens.sources.lines import glob_to_like, select_files
from streamlens.sources.profiles import load_profiles
from streamlens.sources.tables import read_raw_messages, read_table

TRACKED = ("#android",)
EXCLUDED = ("android",)
DAY_FILES = "pagecounts-20260305-*"
SEARCH_TERMS = ("#election",)
SEARCH_RANGE = ("2026-03-04 00:00:00", "2026-03-05 00:00:00")
HELD_OUT_MODULUS = 5
#: Language reports look at the start of a post only.
PROFILED_CHARS = 280


# --- shared inputs ----------------------------------------------------------------

def decoded(spark: SparkSession, tables_dir: str, control: str = CONTROL_MEMBER) -> DataFrame:
    prepare(spark)
    return messages.decode_messages(read_raw_messages(spark, tables_dir), control)


def post_frame(spark: SparkSession, tables_dir: str, extra: Sequence[str] = (), where: Column | None = None) -> DataFrame:
    """Posts, each once. ``where`` is applied before repeated messages are dropped, so only what it keeps is shuffled."""
    prepare(spark)
    rows = messages.posts(messages.decode_messages(read_raw_messages(spark, tables_dir), dedupe=False), extra)
    return messages.unique(rows if where is None else rows.filter(where))


def tagged_posts(spark: SparkSession, tables_dir: str, where: Column | None = None) -> DataFrame:
    return post_frame(spark, tables_dir, ["tags"], where)


def tags_beside(spark: SparkSession, tables_dir: str, terms: Sequence[str], excluded: Sequence[str],
                keep: Sequence[str] = ()) -> DataFrame:
    """Hashtag occurrences on posts tracking ``terms``, without the ``excluded`` tags."""
    tracked = tagged_posts(spark, tables_dir, matches_terms(F.col("text"), terms))
    return hashtags.without_tags(hashtags.explode_tags(tracked, keep), excluded)


def documents_frame(spark: SparkSession, tables_dir: str, where: Column | None = None) -> DataFrame:
    """Search documents; ``where`` may use what a document's id is made of: user, text and created_at."""
    return documents.latest_documents(post_frame(spark, tables_dir, where=where)).select(
        "doc_id", "user", "text", "created_at", "language", "json")


def profile_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return load_profiles(read_table(spark, tables_dir, "lang_profiles"))


def page_lines(spark: SparkSession, tables_dir: str, files: str | None = DAY_FILES) -> DataFrame:
    prepare(spark)
    return select_files(read_table(spark, tables_dir, "pagecount_lines"), files)


def tree_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, tables_dir, "tree_lines")


def cell_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, tables_dir, "cell_store")


# --- message routing --------------------------------------------------------------

def route_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kind of every message: post, control (top-level limit member) or reject."""
    return messages.route(decoded(spark, tables_dir))


def route_messages_substring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kind of every message under the legacy test: 'limit' anywhere is a control."""
    return messages.route(decoded(spark, tables_dir, CONTROL_SUBSTRING))


def parse_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post records of every post message."""
    return post_frame(spark, tables_dir)


def message_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages with their raw value and reason."""
    return messages.rejects(decoded(spark, tables_dir))


def message_kind_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per arrival hour, topic and kind, with late posts."""
    return messages.kind_counts(decoded(spark, tables_dir))


def stream_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour, the statuses received and those that the source withheld."""
    prepare(spark)
    raw = read_raw_messages(spark, tables_dir)
    return messages.completeness(messages.decode_messages(raw, dedupe=False, further=["limit_track", "limit_ms"]))


def dedupe_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First arrival of each status id and its number of copies (batch form)."""
    return messages.first_arrivals(post_frame(spark, tables_dir))


def arrival_lag_quantiles(spark: SparkSession, tables_dir: str,
                          levels: Sequence[float] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate delivery-lag quantiles per topic."""
    return messages.arrival_lag_quantiles(post_frame(spark, tables_dir), levels)


# --- hashtags ---------------------------------------------------------------------

def track_filter(spark: SparkSession, tables_dir: str, terms: Sequence[str] = TRACKED) -> DataFrame:
    """Posts matching any tracked term."""
    return post_frame(spark, tables_dir, where=matches_terms(F.col("text"), terms)).select(
        *MESSAGE_COORDINATES, "user", "text", "created_at", "language")


def explode_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per hashtag occurrence: coordinates, position, tag."""
    return hashtags.explode_tags(tagged_posts(spark, tables_dir))


def hashtag_counts(spark: SparkSession, tables_dir: str, terms: Sequence[str] = TRACKED,
                   excluded: Sequence[str] = EXCLUDED) -> DataFrame:
    """Other hashtags on posts tracking #android, counted over all posts."""
    return hashtags.tag_counts(tags_beside(spark, tables_dir, terms, excluded))


def hashtag_trends(spark: SparkSession, tables_dir: str, terms: Sequence[str] = TRACKED,
                   excluded: Sequence[str] = EXCLUDED, width: str = "1 hour") -> DataFrame:
    """Hourly counts of the hashtags alongside #android, on creation time."""
    occ = tags_beside(spark, tables_dir, terms, excluded, ["created_at"])
    return hashtags.windowed_tag_counts(occ, "created_at", width)


def hashtag_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts holding each pair of different hashtags."""
    return hashtags.cooccurrence(tagged_posts(spark, tables_dir))


def hashtag_clusters(spark: SparkSession, tables_dir: str, min_posts: int = 2) -> DataFrame:
    """Connected components of tags linked by at least ``min_posts`` shared posts."""
    edges = hashtag_cooccurrence(spark, tables_dir).filter(F.col("n_posts") >= min_posts)
    comp = graph.connected_components(edges, "tag_a", "tag_b")
    sizes = comp.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "cluster").select(F.col("node").alias("tag"), "cluster", "cluster_size")


def approx_top_hashtags(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Hashtags holding at least one percent of all occurrences."""
    return hashtags.heavy_hitters(hashtags.explode_tags(tagged_posts(spark, tables_dir), []), min_share)


def trending_hashtags(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per hour, the ``k`` hashtags that rise most above their own level of the day before."""
    return hashtags.rising_tags(tagged_posts(spark, tables_dir), k)


def hashtag_significant_words(spark: SparkSession, tables_dir: str, k: int = 10, min_docs: int = 3) -> DataFrame:
    """Per hashtag, the words that set its posts apart from all others."""
    return hashtags.significant_words(documents_frame(spark, tables_dir), k, min_docs)


def mention_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts by influence: being mentioned by influential accounts counts for more."""
    prepare(spark)
    raw = read_raw_messages(spark, tables_dir)
    # Accounts and links are sets, so repeated messages needn't be dropped first.
    posts = messages.posts(messages.decode_messages(raw, dedupe=False, further=["screen_name"]), ["screen_name"]).filter("screen_name is not null")
    pairs = posts.select(F.lower("screen_name").alias("src"), F.explode_outer(mentioned_accounts(F.col("text"))).alias("dst"))
    checkpoint_root(spark)
    pairs = pairs.distinct().checkpoint()
    accounts = pairs.select(F.explode(F.array("src", "dst")).alias("node")).filter("node is not null").distinct()
    return graph.influence(accounts, pairs.filter("src != dst")).withColumnRenamed("node", "screen_name")


def user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user name: posts, active span, distinct tags and languages."""
    return hashtags.user_activity(tagged_posts(spark, tables_dir))


def user_top_hashtags(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Each user's ``k`` most used hashtags."""
    occ = hashtags.explode_tags(tagged_posts(spark, tables_dir), ["user"])
    counts = occ.groupBy("user", "tag").agg(F.count(F.lit(1)).alias("n"))
    return hashtags.top_per_group(counts, "user", k)


# --- documents and keyed cells ----------------------------------------------------

def post_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON search documents under content-derived ids."""
    return documents_frame(spark, tables_dir).select("doc_id", "json")


def placeholder_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fixed placeholder document for each control notice."""
    return documents.placeholder_documents(messages.controls(decoded(spark, tables_dir)))


def post_cells(spark: SparkSession, tables_dir: str,
               created_pattern: str = documents.DOCUMENT_TIME_PATTERN) -> DataFrame:
    """Four wide-column cells per post under its content key."""
    return documents.post_cells(post_frame(spark, tables_dir), created_pattern) \
        .select("row_key", "family", "qualifier", "cell_value")


def keyed_table_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest version of every cell of the keyed post table."""
    return documents.latest_cells(cell_store(spark, tables_dir))


def keyed_table_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per row key with the four post fields."""
    return documents.cell_rows(cell_store(spark, tables_dir))


def keyed_rows_to_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete keyed rows re-indexed as documents."""
    return documents.rows_to_documents(keyed_table_rows(spark, tables_dir))


def keyed_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post cells merged over the existing keyed table (batch form of the upsert)."""
    new = documents.post_cells(post_frame(spark, tables_dir), collapse=False)
    return documents.upsert_cells(cell_store(spark, tables_dir), new)


# --- dashboards over documents ----------------------------------------------------

def post_histogram(spark: SparkSession, tables_dir: str, width: str = "1 hour") -> DataFrame:
    """Documents per creation hour and supplied language."""
    return explore.histogram(documents_frame(spark, tables_dir), "created_at", "language", width)


def post_top_users(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The user names with the most documents."""
    return explore.top_values(documents_frame(spark, tables_dir), "user", k)


def post_top_languages(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The supplied languages with the most documents."""
    return explore.top_values(documents_frame(spark, tables_dir), "language", k)


def post_search(spark: SparkSession, tables_dir: str, terms: Sequence[str] = SEARCH_TERMS,
                start: str = SEARCH_RANGE[0], end: str = SEARCH_RANGE[1], k: int = 20) -> DataFrame:
    """Newest documents matching terms in a half-open time range."""
    hits = documents_frame(spark, tables_dir, explore.matches(terms, start, end))
    return explore.search(hits, terms, start, end, k)


def hourly_distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts and exact distinct user names per creation hour."""
    return explore.hourly_users(post_frame(spark, tables_dir))


def approx_distinct_users_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct user names per creation hour."""
    return explore.hourly_users_estimate(post_frame(spark, tables_dir))


# --- language identification ------------------------------------------------------

def profile_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language profile files as a gram model."""
    return profile_model(spark, tables_dir)


def language_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles trained on posts and their supplied labels."""
    return language.train_profiles(post_frame(spark, tables_dir), max_chars=PROFILED_CHARS)


def profile_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trained profiles in the profile-file format."""
    return language.export_profiles(language_profiles(spark, tables_dir))


def detect_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most likely language of every post under the given profiles."""
    return language.detect(post_frame(spark, tables_dir), profile_model(spark, tables_dir),
                           MESSAGE_COORDINATES, max_chars=PROFILED_CHARS)


def detect_language_trained(spark: SparkSession, tables_dir: str,
                            modulus: int = HELD_OUT_MODULUS) -> DataFrame:
    """Held-out posts (status_id % modulus == 0) labelled by profiles trained on the rest."""
    held = F.pmod(F.col("status_id"), F.lit(modulus)) == 0
    model = language.train_profiles(post_frame(spark, tables_dir, where=~held), max_chars=PROFILED_CHARS)
    test = post_frame(spark, tables_dir, where=held).withColumnRenamed("language", "supplied")
    scored = language.detect(test, model, MESSAGE_COORDINATES, max_chars=PROFILED_CHARS, keep=["supplied"])
    return scored.select(*MESSAGE_COORDINATES, "supplied", F.col("language").alias("detected"), "score")


def language_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy per supplied language and overall."""
    return language.accuracy(detect_language_trained(spark, tables_dir))


def language_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supplied-versus-detected counts on the held-out posts."""
    return language.confusion(detect_language_trained(spark, tables_dir))


def label_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts whose supplied language differs from the detected one."""
    p = post_frame(spark, tables_dir)
    scored = language.detect(p, profile_model(spark, tables_dir), MESSAGE_COORDINATES, max_chars=PROFILED_CHARS)
    return (p.join(scored.withColumnRenamed("language", "detected"), MESSAGE_COORDINATES)
            .filter(F.col("language") != F.col("detected"))
            .select(*MESSAGE_COORDINATES, "user", "text", F.col("language").alias("supplied"), "detected"))


def top_hashtags_per_language(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent hashtags per detected language."""
    p = tagged_posts(spark, tables_dir)
    scored = language.detect(p, profile_model(spark, tables_dir), MESSAGE_COORDINATES, max_chars=PROFILED_CHARS)
    occ = hashtags.explode_tags(p).join(scored, MESSAGE_COORDINATES)
    counts = occ.groupBy("language", "tag").agg(F.count(F.lit(1)).alias("n"))
    return hashtags.top_per_group(counts, "language", k)


# --- tree inventories -------------------------------------------------------------

def tree_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tree lines with a parseable height."""
    return delimited.tree_rows(tree_lines(spark, tables_dir))


def tree_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tree lines that are neither headers nor parseable, with the reason."""
    return delimited.tree_rejects(tree_lines(spark, tables_dir))


def tree_height_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of trees with a strictly positive height."""
    return delimited.height_count(tree_lines(spark, tables_dir))


def tree_height_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, count and mean of strictly positive heights."""
    return delimited.height_summary(tree_lines(spark, tables_dir)) \
        .select("total_height", "n_positive", "mean_height")


def tree_height_by_species(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive-height statistics per species."""
    return delimited.heights_by_species(tree_lines(spark, tables_dir))


def tree_height_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file line, header, reject and height report."""
    return delimited.heights_by_file(tree_lines(spark, tables_dir))


# --- page counts ------------------------------------------------------------------

def pagecount_rows(spark: SparkSession, tables_dir: str, files: str = DAY_FILES) -> DataFrame:
    """Project and views of the well-formed lines of the selected files."""
    return delimited.page_rows(page_lines(spark, tables_dir, files)) \
        .select("line_id", "file_name", "project", "views")


def pagecount_rejects(spark: SparkSession, tables_dir: str, files: str = DAY_FILES) -> DataFrame:
    """Selected lines without a views field or with a non-integer one."""
    return delimited.page_rejects(page_lines(spark, tables_dir, files))


def pagecount_file_summary(spark: SparkSession, tables_dir: str, files: str = DAY_FILES) -> DataFrame:
    """Per file: lines, rejects, views and whether the day's pattern selects it."""
    return delimited.file_summary(page_lines(spark, tables_dir, None), glob_to_like(files))


def pageview_totals(spark: SparkSession, tables_dir: str, files: str = DAY_FILES) -> DataFrame:
    """Views per project, case-sensitive."""
    return delimited.project_totals(delimited.page_rows(page_lines(spark, tables_dir, files)))


def pageview_sorted(spark: SparkSession, tables_dir: str, files: str = DAY_FILES) -> DataFrame:
    """Project totals with their position in code-point order."""
    totals = pageview_totals(spark, tables_dir, files)
    return with_positions(totals, [F.col("project").asc()]).select("position", "project", "views")


def pageview_sorted_ci(spark: SparkSession, tables_dir: str, files: str = DAY_FILES) -> DataFrame:
    """Project totals with their position in case-insensitive order."""
    totals = pageview_totals(spark, tables_dir, files)
    order = [F.lower("project").asc(), F.col("project").asc(), F.col("views").asc()]
    return with_positions(totals, order).select("position", "project", "views")


def pageview_top10(spark: SparkSession, tables_dir: str, files: str = DAY_FILES, k: int = 10) -> DataFrame:
    """The ``k`` projects with the most views."""
    totals = pageview_totals(spark, tables_dir, files)
    return top_k(totals, [F.col("views").desc(), F.col("project").asc()], k) \
        .select("position", "project", "views")


def pageview_hourly_totals(spark: SparkSession, tables_dir: str, files: str = DAY_FILES) -> DataFrame:
    """Views and lines per hourly file and project."""
    return delimited.hourly_totals(delimited.page_rows(page_lines(spark, tables_dir, files)))


def pageview_top_titles(spark: SparkSession, tables_dir: str, files: str = DAY_FILES, k: int = 10) -> DataFrame:
    """The ``k`` most viewed pages of each project, however their titles are encoded."""
    totals = delimited.title_totals(delimited.page_rows(page_lines(spark, tables_dir, files)))
    return hashtags.top_per_group(totals, "project", k, "title", "views")


def approx_distinct_titles(spark: SparkSession, tables_dir: str, files: str = DAY_FILES) -> DataFrame:
    """Estimated distinct titles per project."""
    return delimited.distinct_titles(delimited.page_rows(page_lines(spark, tables_dir, files)))
