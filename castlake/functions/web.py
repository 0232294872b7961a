"""Web-visit expressions: landing-URL parameters, tracking ids, traffic source
and postal codes.  The query string is split with array higher-order
functions, so no Python runs per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Landing-URL outputs and the query key each reads (first non-blank value).
URL_PARAMETERS = [
    ("utm_source", "utm_source"), ("utm_medium", "utm_medium"), ("utm_campaign", "utm_campaign"),
    ("utm_content", "utm_content"), ("utm_term", "utm_term"),
    ("url_gclid", "gclid"), ("url_gbraid", "gbraid"), ("url_wbraid", "wbraid"),
    ("url_fbclid", "fbclid"), ("url_msclkid", "msclkid"),
    ("dclid", "dclid"), ("cid", "cid"), ("pid", "pid"), ("affid", "affid"), ("ref", "ref"),
    ("search_keywords", ("q", "query")),
    ("order_id", "order_id"), ("product_id", "product_id"),
    ("url_session_id", "session_id"), ("user_id", "user_id"),
]

# Tracking parameters in priority order.
TRACKING_PARAMETERS = [
    "gclid", "gad_source", "gbraid", "wbraid", "dclid", "fbclid", "fbc", "fbp", "msclkid",
    "msadid", "mstokid", "ttduid", "bwid", "twclid", "li_fat_id", "snapcid", "ttclid",
    "pinterest_sclcid", "uid", "uid2", "uid3",
]

# Paid label of each tracking parameter that names a network.
PAID_LABELS = {
    "gclid": "google-paid", "gad_source": "google-paid", "gbraid": "google-paid",
    "wbraid": "google-paid", "dclid": "google-paid",
    "fbclid": "facebook-paid", "fbc": "facebook-paid", "fbp": "facebook-paid",
    "msclkid": "microsoft-paid", "msadid": "microsoft-paid", "mstokid": "microsoft-paid",
    "ttduid": "thetradedesk-paid", "bwid": "ott-paid", "li_fat_id": "linkedin-paid",
    "snapcid": "snapchat-paid", "pinterest_sclcid": "pinterest-paid", "twclid": "twitter-paid",
    "ttclid": "tiktok-paid",
}

# Referrer domain lists, tested in this order by substring.
SOCIAL_DOMAINS = ["facebook.com", "meta.com", "instagram.com", "linkedin.com", "twitter.com",
                  "tiktok.com", "snapchat.com", "pinterest.com", "reddit.com", "tumblr.com",
                  "quora.com"]
SEARCH_DOMAINS = ["google.com", "bing.com", "yahoo.com", "duckduckgo.com", "baidu.com",
                  "yandex.com", "ask.com"]
SHOPPING_DOMAINS = ["amazon.com", "ebay.com", "walmart.com", "target.com", "bestbuy.com",
                    "etsy.com", "shopify.com"]
VIDEO_DOMAINS = ["youtube.com", "vimeo.com", "dailymotion.com", "twitch.tv"]


def _pairs(query: Column) -> Column:
    """Array of (k, v) structs split at the first '='; no '=' gives v = ''."""
    return F.transform(
        F.split(query, "&"),
        lambda p: F.struct(
            F.substring_index(p, "=", 1).alias("k"),
            F.when(F.instr(p, "=") > 0, F.substr(p, F.instr(p, "=") + 1)).otherwise(F.lit("")).alias("v")))


def _key_is(name: str):
    return lambda p: p["k"] == name


def decode_value(v: Column) -> Column:
    """'+' to space, then percent-decoding; the raw value if decoding fails."""
    return F.coalesce(F.try_url_decode(F.replace(v, F.lit("+"), F.lit(" "))), v)


def first_values(url: Column) -> Column:
    """Map from query key to its first non-blank decoded value."""
    query = F.regexp_extract(url, r"^[^?]*\?([^#]*)", 1)
    pairs = F.transform(_pairs(query), lambda p: F.struct(p["k"].alias("k"), decode_value(p["v"]).alias("v")))
    usable = F.filter(pairs, lambda p: F.trim(p["v"]) != "")
    empty = F.create_map().cast("map<string,string>")
    return F.aggregate(usable, empty, lambda acc, p: F.when(F.map_contains_key(acc, p["k"]), acc)
                       .otherwise(F.map_concat(acc, F.create_map(p["k"], p["v"]))))


def add_url_parameters(df: DataFrame, url: str = "url") -> DataFrame:
    """Base URL plus the first non-blank decoded value of each listed key."""
    out = df.withColumn("__params", first_values(F.col(url)))
    cols = {"base_url": F.when(F.col(url).isNotNull(), F.regexp_extract(F.col(url), r"^([^?#]*)", 1))}
    for name, keys in URL_PARAMETERS:
        keys = (keys,) if isinstance(keys, str) else keys
        cols[name] = F.coalesce(*[F.try_element_at(F.col("__params"), F.lit(k)) for k in keys])
    return out.withColumns(cols).drop("__params")


def tracking_choice(url: Column, gclid: Column | None = None) -> Column:
    """Struct (t, v) of the first tracking parameter found, or null.

    Parameters are tried in priority order; for each, the URL's raw query
    text after the first '?' (fragment kept, values not decoded, first
    occurrence) comes before a same-named session column (only ``gclid``).
    A null or empty URL gives null without trying columns.
    """
    names = F.array(*[F.lit(n) for n in TRACKING_PARAMETERS])
    query = F.when(F.instr(url, "?") > 0, F.substr(url, F.instr(url, "?") + 1))
    ranked = F.transform(_pairs(query), lambda p, i: F.struct(
        (F.array_position(names, p["k"]) * 2).alias("prio"), i.alias("pos"), p["k"].alias("t"), p["v"].alias("v")))
    best = F.array_min(F.filter(ranked, lambda r: r["prio"] > 0))
    if gclid is not None:
        from_col = F.when(gclid.isNotNull() & (gclid != ""), F.struct(
            F.lit(3).cast("bigint").alias("prio"), F.lit(0).alias("pos"), F.lit("gclid").alias("t"), gclid.alias("v")))
        best = F.least(best, from_col)
    return F.when(url.isNotNull() & (url != ""), F.struct(best["t"].alias("t"), best["v"].alias("v")))


def add_tracking(df: DataFrame, url: str = "url", gclid: str | None = "gclid") -> DataFrame:
    """tracking_type and tracking_value columns."""
    out = df.withColumn("__tp", tracking_choice(F.col(url), F.col(gclid) if gclid else None))
    return out.withColumns({"tracking_type": F.col("__tp.t"), "tracking_value": F.col("__tp.v")}).drop("__tp")


def referrer_domain(referrer: Column) -> Column:
    """Last two dot-labels of the referrer host (after the last '//', up to '/')."""
    host = F.substring_index(F.substring_index(referrer, "//", -1), "/", 1)
    return F.regexp_extract(host, r"([^.]*\.)?[^.]*$", 0)


def traffic_source(referrer: Column, url: Column, tracking_type: Column, domain: Column | None = None) -> Column:
    """Traffic source label: direct, a paid network, organic search, social,
    shopping, video or the referring domain (first rule that applies).
    ``domain`` may pass a precomputed ``referrer_domain(referrer)``."""
    d = referrer_domain(referrer) if domain is None else domain
    paid = tracking_type.isNotNull()
    labels = F.create_map(*[F.lit(x) for kv in PAID_LABELS.items() for x in kv])
    label = (F.when(referrer.isNull() | (F.trim(referrer) == ""), F.lit("direct"))
             .when(F.try_element_at(labels, tracking_type).isNotNull(), F.try_element_at(labels, tracking_type)))
    for group, domains in (("social", SOCIAL_DOMAINS), ("search", SEARCH_DOMAINS),
                           ("shopping", SHOPPING_DOMAINS), ("video", VIDEO_DOMAINS)):
        for dom in domains:
            name = dom.split(".")[0]
            plain = f"{name}-organic" if group == "search" else name
            label = label.when(d.contains(dom), F.when(paid, F.lit(f"{name}-paid")).otherwise(F.lit(plain)))
    return label.when(F.coalesce(url.contains(d), F.lit(False)), F.lit("direct")).otherwise(d)


def add_traffic_source(df: DataFrame, referrer: str = "referrer", url: str = "url",
                       tracking_type: str = "tracking_type") -> DataFrame:
    """calculated_source column (needs tracking_type)."""
    out = df.withColumn("__domain", referrer_domain(F.col(referrer)))
    return out.withColumn("calculated_source", traffic_source(
        F.col(referrer), F.col(url), F.col(tracking_type), F.col("__domain"))).drop("__domain")


def normalize_postal(code: Column) -> Column:
    """Upper-case with every U+0020 space removed."""
    return F.upper(F.replace(code, F.lit(" "), F.lit("")))
