"""Secrets in texts, found by regular expressions behind a trigram index, in Spark SQL functions alone."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kibble.llm.trigrams import Query, rarest, required_trigrams
from kibble.session import materialize

# Numbers that are summed up in one go, see running_starts.
BLOCK = 512


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` count from left to right without overlap; those whose ``group`` has
    fewer than ``least`` characters are dropped afterwards."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE = [
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
]
# Token formats as their issuers document them.
RULES = BASE + [
    Rule("aws-temporary", r"ASIA[A-Z0-9]{16,}"),
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("github-fine-grained", r"github_pat_[A-Za-z0-9_]{60,}"),
    Rule("gitlab", r"glpat-[A-Za-z0-9_-]{20,}"),
    Rule("slack", r"xox[abeoprs]-[A-Za-z0-9-]{10,}"),
    Rule("slack-webhook", r"hooks\.slack\.com/services/[A-Za-z0-9/]{20,}"),
    Rule("discord-webhook", r"discord(?:app)?\.com/api/webhooks/[0-9]{17,20}/[A-Za-z0-9_-]{60,}"),
    Rule("telegram", r"[0-9]{8,10}:AA[A-Za-z0-9_-]{33}"),
    Rule("stripe", r"[rs]k_(?:live|test)_[A-Za-z0-9]{16,}"),
    Rule("square", r"sq0(?:atp|csp)-[A-Za-z0-9_-]{22,}"),
    Rule("shopify", r"shp(?:at|ca|pa|ss)_[0-9a-fA-F]{32}"),
    Rule("google-api", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("google-oauth", r"ya29\.[A-Za-z0-9_-]{20,}"),
    Rule("azure-storage", r"AccountKey=[A-Za-z0-9+/]{40,}={0,2}"),
    Rule("openai", r"sk-(?:proj-)?[A-Za-z0-9_-]{32,}"),
    Rule("huggingface", r"hf_[A-Za-z]{34}"),
    Rule("npm", r"npm_[A-Za-z0-9]{36}"),
    Rule("pypi", r"pypi-AgEIcHlwaS5vcmc[A-Za-z0-9_-]{50,}"),
    Rule("docker", r"dckr_pat_[A-Za-z0-9_-]{27}"),
    Rule("sendgrid", r"SG\.[A-Za-z0-9_-]{22}\.[A-Za-z0-9_-]{43}"),
    Rule("mailgun", r"key-[0-9a-f]{32}"),
    Rule("mailchimp", r"[0-9a-f]{32}-us[0-9]{1,2}"),
    Rule("twilio", r"SK[0-9a-f]{32}"),
    Rule("digitalocean", r"do[opr]_v1_[0-9a-f]{64}"),
    Rule("databricks", r"dapi[0-9a-f]{32}"),
    Rule("grafana", r"glsa_[A-Za-z0-9]{32}_[0-9a-f]{8}"),
    Rule("new-relic", r"NRAK-[A-Z0-9]{27}"),
    Rule("vault", r"hvs\.[A-Za-z0-9_-]{24,}"),
    Rule("age", r"AGE-SECRET-KEY-1[A-Z0-9]{58}"),
    Rule("private-key", r"-----BEGIN (?:[A-Z]{2,9} ){0,3}PRIVATE KEY(?: BLOCK)?-----"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("url-password", r"(?:[a-z][a-z0-9+.-]{1,20})://[^\s:/?#@]{1,100}:[^\s/?#@]{3,100}@"),
    Rule("authorization", r"(?i:authorization)[\"']?:\x20*[\"']?(?i:bearer|basic)\x20+[A-Za-z0-9._~+/-]{16,}=*"),
]


def _constant(values: list, kind: str) -> Column:
    """``values`` as one literal; Spark reads it once, when it plans the query."""
    return F.from_json(F.lit(json.dumps(values)), kind)


def trigram_index(texts: DataFrame, grams: list[str]) -> DataFrame:
    """Postings (gram, key) of those ``grams`` that the texts hold, with A-Z in lower case.
    ``texts`` has the columns key and text."""
    lower = texts.select("key", F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("lower"))
    held = F.filter(_constant(grams, "array<string>"), lambda gram: F.contains("lower", gram))
    return lower.select(F.explode(held).alias("gram"), "key")


def candidates(postings: DataFrame, queries: list[Query]) -> DataFrame:
    """For every key, the numbers of the ``queries`` that its postings meet.

    The terms of all queries are one small table. Each alternative of a query has a bit for each
    of its trigrams; the bits of one key are united before the shuffle, so that a text with many
    copies or a trigram in every text adds no more than others."""
    terms = [{"rule": number, "alternative": which, "gram": gram, "bit": 1 << bit, "all": (1 << len(grams)) - 1}
             for number, query in enumerate(queries) for which, grams in enumerate(sorted(map(sorted, query)))
             for bit, gram in enumerate(grams)]
    table = postings.sparkSession.range(1).select(F.inline(_constant(terms, "array<struct<rule:int,alternative:int,gram:string,bit:long,all:long>>")))
    met = (postings.join(F.broadcast(table), "gram").groupBy("key", "rule", "alternative", "all")
           .agg(F.bit_or("bit").alias("bits")).where(F.col("bits") == F.col("all")))
    return met.groupBy("key").agg(F.collect_set("rule").alias("rules"))


def running_starts(sizes: Column) -> Column:
    """For each number of an array the sum of those before it. Blocks are summed up first and
    then moved to where they begin, so that long arrays aren't copied for each element."""
    none = F.expr("CAST(array() AS array<bigint>)")

    def starts(values: Column) -> Column:
        step = lambda seen, value: F.struct((seen["total"] + value).alias("total"), F.concat(seen["starts"], F.array(seen["total"])).alias("starts"))
        return F.aggregate(values, F.struct(F.lit(0).cast("long").alias("total"), none.alias("starts")), step)

    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(sizes) - 1) / BLOCK).cast("int")), lambda b: starts(F.slice(sizes, b * BLOCK + 1, F.lit(BLOCK))))
    moved = lambda parts: F.zip_with(parts, starts(F.transform(parts, lambda p: p["total"]))["starts"], lambda part, begin: F.transform(part["starts"], lambda s: s + begin))
    return F.when(F.size(sizes) > 0, F.flatten(F.transform(F.array(blocks), moved)[0])).otherwise(none)


def _spans(text: Column, tried: Column) -> Column:
    """The spans of all ``tried`` rules in ``text``. The text between the matches tells where they are."""
    return F.transform(F.filter(tried, lambda r: F.rlike(text, r["pattern"])), lambda r: F.struct(
        r["number"].alias("number"), r["kind"].alias("kind"), r["least"].alias("least"),
        F.transform(F.split(text, r["pattern"]), lambda part: F.length(part).cast("long")).alias("gaps"),
        F.transform(F.regexp_extract_all(text, r["pattern"], F.lit(0)), lambda part: F.length(part).cast("long")).alias("lengths"),
        F.transform(F.regexp_extract_all(text, r["pattern"], r["group"]), lambda part: F.length(part)).alias("judged")))


def scan_secrets(docs: DataFrame, text: str = "text", rules: list[Rule] = RULES) -> DataFrame:
    """``docs`` with ``secrets``: an array of (kind, start, end), in characters from 0 with the end
    exclusive, by start and then in the order of ``rules``. An input column of that name is replaced.

    1. Each rule's expression gives a Boolean query over trigrams (``required_trigrams``), of which the rarest stay. An index
       of the trigrams that occur in some query is written for all texts, keyed by their hash.
    2. The postings are intersected for each query. What remains are candidates, a few rules for a few texts.
    3. Every text is matched with the rules that it is a candidate of, and with those
       whose query any text meets. So an equal hash of two texts costs time, never a result.

    NULL and empty texts hold no secrets. Repeated rows get equal results. Secrets of different
    kinds may overlap."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "secrets"]).alias("row"),
                       F.coalesce(docs[f"`{text}`"].cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("key", F.when(F.col("text") != "", F.xxhash64("text")))
    queries = [rarest(required_trigrams(rule.pattern)) for rule in rules]
    grams = sorted({gram for query in queries for one in query for gram in one})
    postings = materialize(trigram_index(rows.where("key IS NOT NULL"), grams), docs.sparkSession, "trigram_index")
    chosen = materialize(candidates(postings, queries), docs.sparkSession, "secret_candidates")
    table = _constant([asdict(rule) | {"number": number, "always": frozenset() in query} for number, (rule, query) in enumerate(zip(rules, queries))],
                      "array<struct<number:int,kind:string,pattern:string,group:int,least:int,always:boolean>>")
    tried = F.filter(table, lambda r: r["always"] | F.coalesce(F.array_contains("rules", r["number"]), F.lit(False)))
    found = rows.join(chosen, "key", "left").select("row", _spans(F.col("text"), tried).alias("found"))
    # Matches and the text between them take turns, so every second start is that of a match.
    turns = lambda f: F.flatten(F.zip_with(F.slice(f["gaps"], 1, F.size(f["lengths"])), f["lengths"], lambda gap, length: F.array(gap, length)))
    placed = found.withColumn("found", F.transform("found", lambda f: F.struct(f["number"].alias("number"), f["kind"].alias("kind"), f["least"].alias("least"),
                              f["lengths"].alias("lengths"), f["judged"].alias("judged"), running_starts(turns(f)).alias("starts"))))
    spans = F.flatten(F.transform("found", lambda f: F.filter(F.transform(f["lengths"], lambda length, i: F.when(
        F.get(f["judged"], i) >= f["least"], F.struct(F.get(f["starts"], 2 * i + 1).alias("start"), f["number"].alias("number"), f["kind"].alias("kind"), length.alias("length")))),
        lambda span: span.isNotNull())))
    secrets = F.transform(F.sort_array(spans), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), (s["start"] + s["length"]).alias("end")))
    return placed.select("row.*", secrets.alias("secrets"))


def find_document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of every document: counts of the common kinds, and all spans as text."""
    found = scan_secrets(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda s: s["kind"].isin([r.kind for r in BASE]))
    return found.select("doc_id", *[count(r.kind).alias(f"n_{r.kind}") for r in BASE],
                        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
