"""Site files: URLs listed in sitemap XML and directives in robots.txt.

Both take a table of already fetched bodies (``url, body``) and expand it
with native XML and string functions, one output row per URL or directive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SITEMAP_SCHEMA = "url ARRAY<STRUCT<loc: STRING, lastmod: STRING>>"


def sitemap_urls(bodies: DataFrame) -> DataFrame:
    """(sitemap, loc, lastmod) for every <url> of every sitemap body."""
    parsed = bodies.select(F.col("url").alias("sitemap"),
                           F.from_xml("body", SITEMAP_SCHEMA, {"rowTag": "urlset"}).alias("__x"))
    entries = parsed.select("sitemap", F.explode("__x.url").alias("__u"))
    return entries.select("sitemap", F.trim("__u.loc").alias("loc"),
                          F.to_date(F.substring(F.trim("__u.lastmod"), 1, 10)).alias("lastmod"))


def robots_directives(bodies: DataFrame) -> DataFrame:
    """(robots_url, line, directive, content) for every directive line;
    comments and blank lines are skipped, directive names lower-cased."""
    lines = bodies.select(F.col("url").alias("robots_url"),
                          F.posexplode(F.split("body", "\r?\n")).alias("__n", "__text"))
    text = F.trim(F.regexp_replace("__text", "#.*$", ""))
    m = r"^([A-Za-z-]+)\s*:\s*(.*)$"
    out = lines.withColumn("__t", text).where(F.col("__t").rlike(m))
    return out.select("robots_url", (F.col("__n") + 1).alias("line"),
                      F.lower(F.regexp_extract("__t", m, 1)).alias("directive"),
                      F.trim(F.regexp_extract("__t", m, 2)).alias("content"))
