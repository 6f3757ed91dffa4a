"""Crawl-side jobs: records, pages, links, domains and their reports.

Each function takes ``(spark, data_dir)`` and returns the job's result as a
DataFrame with a fixed schema; jobs with side outputs (quarantine, index,
exports) write them below the shared folder (see ``webhealth.session``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from webhealth.operators import domains as D
from webhealth.operators import pages as P
from webhealth.operators import records as R
from webhealth.plans.context import Pipeline, select_columns
from webhealth.session import input_key, work_path
from webhealth.sources import tables


def _out(spark: SparkSession, data_dir: str, *parts: str) -> str:
    return work_path(spark, "out", input_key(data_dir), *parts)


# --- records -----------------------------------------------------------------

def warc_scan_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean records; malformed ones are written to a quarantine table."""
    records = tables.warc_records(spark, data_dir)
    R.quarantine(records).write.mode("overwrite").parquet(_out(spark, data_dir, "quarantine"))
    return select_columns(R.validate_records(records),
                          "record_id string, warc_file string, offset bigint, member_length bigint, "
                          "warc_type string, target_uri string, warc_date timestamp, ip_address string, "
                          "content_type string, concurrent_to string, payload_digest string, "
                          "content_length bigint, block binary, crawl string")


def record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.record_count(tables.warc_records(spark, data_dir))


def manifest_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.manifest_reconcile(tables.warc_manifest(spark, data_dir),
                                tables.warc_records(spark, data_dir))


def sample_records(spark: SparkSession, data_dir: str, n: int = 100, seed: int = 42) -> DataFrame:
    return R.sample_records(tables.warc_records(spark, data_dir), n=n, seed=seed)


# --- pages -------------------------------------------------------------------

def decode_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return Pipeline(spark, data_dir).pages.select("record_id", "url", "crawl", "fetched_at", "html")


# Anchors, links and text are computed on every copy of a record and the
# small results are deduplicated: copies give identical rows, and the page
# HTML itself never has to be shuffled to find them.

def extract_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_columns(P.extract_anchors(Pipeline(spark, data_dir).page_copies),
                          "record_id string, pos int, anchor string").distinct()


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_columns(P.extract_links(Pipeline(spark, data_dir).page_copies),
                          "record_id string, url string, pos int, href string").distinct()


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.page_text(Pipeline(spark, data_dir).page_copies).distinct()


def preview_json(spark: SparkSession, data_dir: str, n: int = 5, seed: int = 42) -> DataFrame:
    return P.preview_json(tables.warc_records(spark, data_dir), n=n, seed=seed)


# --- domains -----------------------------------------------------------------

def suffix_rule_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return Pipeline(spark, data_dir).rules


def apex_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apex of every host seen in a page URL or an href of the extracted links."""
    p = Pipeline(spark, data_dir)
    return p.apex.select("host", "apex")


def _pairs_columns(df: DataFrame) -> DataFrame:
    return select_columns(df, "record_id string, pos int, src_domain string, dst_domain string")


def domain_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pairs_columns(Pipeline(spark, data_dir).link_pairs)


def external_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pairs_columns(D.external_pairs(Pipeline(spark, data_dir).link_pairs))


def distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return Pipeline(spark, data_dir).pairs


def all_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.all_domains(Pipeline(spark, data_dir).pairs)


def link_kind_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    links = p.links.select("crawl", "record_id", "pos", "src_host", "dst_host").distinct()
    return D.link_kind_counts(D.link_kinds(links, D.host_pair_kinds(p.crawl_host_pairs, p.apex)))


def crawl_domain_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.crawl_domain_trend(Pipeline(spark, data_dir).crawled)


def dangling_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return D.dangling_domains(p.pairs, p.crawled.select("name"))


def approx_distinct_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated domains per crawl; repeated host pairs are folded before the apex joins."""
    p = Pipeline(spark, data_dir)
    external = D.external_pairs(D.domain_pairs(p.crawl_host_pairs, p.apex))
    return D.approx_distinct_domains(external)


def approx_top_inlinked(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    external = D.external_pairs(Pipeline(spark, data_dir).link_pairs)
    return D.approx_top_inlinked(external, k=k)


def top_inlinked_domains(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return D.top_inlinked_domains(Pipeline(spark, data_dir).pairs, k=k)


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = Pipeline(spark, data_dir).pairs
    return D.degree_distribution(pairs, D.all_domains(pairs))


# --- the same results in DuckDB SQL over the raw tables, used by the tests ------

RECORD_COUNT_SQL = """
WITH r AS (SELECT DISTINCT record_id, split_part(warc_file, '/', 1) AS crawl, warc_type,
                           content_length FROM warc_records)
SELECT crawl, warc_type, CAST(count(*) AS BIGINT) AS n_records,
       CAST(sum(content_length) AS BIGINT) AS n_bytes
FROM r GROUP BY ALL
"""

MANIFEST_RECONCILE_SQL = """
WITH r AS (SELECT DISTINCT record_id, warc_file, octet_length(block) < content_length AS cut
           FROM warc_records),
found AS (SELECT warc_file, count(*) AS n_found, count(*) FILTER (WHERE cut) AS n_truncated
          FROM r GROUP BY warc_file),
j AS (SELECT coalesce(m.warc_file, f.warc_file) AS warc_file, m.warc_file IS NOT NULL AS listed,
             m.record_count AS expected, coalesce(f.n_found, 0) AS n_found,
             coalesce(f.n_truncated, 0) AS n_truncated
      FROM warc_manifest m FULL OUTER JOIN found f ON m.warc_file = f.warc_file)
SELECT warc_file, listed, CAST(expected AS INTEGER) AS expected, CAST(n_found AS BIGINT) AS n_found,
       CAST(n_truncated AS BIGINT) AS n_truncated,
       CASE WHEN listed AND n_found = 0 THEN 'missing'
            WHEN NOT listed THEN 'unlisted'
            WHEN expected IS NOT NULL AND n_found < expected THEN 'short'
            WHEN n_found > expected THEN 'extra'
            ELSE 'complete' END AS state
FROM j
"""

SUFFIX_RULE_PARSE_SQL = r"""
WITH l AS (SELECT line_no, trim(line) AS t FROM suffix_rules),
m AS (
    SELECT l.line_no, l.t,
           (SELECT count(*) FROM l b WHERE b.t = '// ===BEGIN PRIVATE DOMAINS==='
                                       AND b.line_no < l.line_no)
         > (SELECT count(*) FROM l e WHERE e.t = '// ===END PRIVATE DOMAINS==='
                                       AND e.line_no < l.line_no) AS priv
    FROM l),
r AS (
    SELECT lower(regexp_extract(t, '^(\S+)', 1)) AS rule,
           CASE WHEN priv THEN 'private' ELSE 'icann' END AS section, line_no
    FROM m WHERE t <> '' AND NOT starts_with(t, '//'))
SELECT rule, regexp_replace(rule, '^!', '') AS suffix,
       CASE WHEN starts_with(rule, '!') THEN 'exception'
            WHEN starts_with(rule, '*.') THEN 'wildcard' ELSE 'normal' END AS kind,
       section,
       CAST(len(string_split(regexp_replace(rule, '^!', ''), '.')) AS INTEGER) AS n_labels,
       CAST(min(line_no) AS INTEGER) AS line_no
FROM r GROUP BY rule, section
"""
