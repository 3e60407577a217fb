"""Licence statements in texts, found by ordered signature rules in Spark SQL functions alone."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a run of letters, digits and signs beyond ASCII; everything else parts words.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Rule:
    """``pattern`` is a regular expression over lower-case words with one space between them.
    Rules of a lower ``priority`` win. ``keyword`` begins a word in every text that the rule can match."""

    label: str
    keyword: str
    pattern: str
    priority: int
    confidence: float


# Licence families: label, a word that names it, its names as word patterns, and its versions
# (empty for a family without versions).
FAMILIES = [
    ("apache", "apache", r"apache(?: software)?", ["1 0", "1 1", "2 0"]),
    ("mit", "mit", r"mit(?: x11| expat)?", []),
    ("bsd", "bsd", r"(?:(?:2|3|4|two|three|four) clause |new |modified |simplified )?bsd", []),
    ("gpl", "gnu", r"gnu (?:general public|gpl)", ["1", "2", "3"]),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public", ["2 1", "3"]),
    ("agpl", "affero", r"(?:gnu )?affero general public", ["3"]),
    ("mpl", "mozilla", r"mozilla public", ["1 0", "1 1", "2 0"]),
    ("epl", "eclipse", r"eclipse public", ["1 0", "2 0"]),
    ("cddl", "distribution", r"common development and distribution", ["1 0", "1 1"]),
    ("eupl", "european", r"european union public", ["1 0", "1 1", "1 2"]),
    ("artistic", "artistic", r"(?:perl )?artistic", ["1 0", "2 0"]),
    ("bsl", "boost", r"boost software", ["1 0"]),
    ("isc", "isc", r"isc", []),
    ("zlib", "zlib", r"zlib(?: libpng)?", []),
    ("unlicense", "unlicense", r"(?:the )?unlicense", []),
    ("wtfpl", "wtfpl", r"wtfpl", ["2"]),
    ("ofl", "sil", r"sil open font", ["1 0", "1 1"]),
    ("odbl", "database", r"open (?:data commons )?database", ["1 0"]),
    ("gfdl", "documentation", r"gnu free documentation", ["1 1", "1 2", "1 3"]),
    ("psf", "python", r"python(?: software foundation)?", ["2 0"]),
    ("afl", "academic", r"academic free", ["2 1", "3 0"]),
    ("osl", "open", r"open software", ["2 1", "3 0"]),
    ("cpl", "common", r"common public", ["1 0"]),
    ("ms-pl", "microsoft", r"microsoft (?:public|reciprocal)", []),
    ("postgresql", "postgresql", r"postgresql", []),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa(?: open source)?", []),
]
# Short names that mean a licence also without that word: label, pattern, and versions.
SHORT_NAMES = [
    ("gpl", "gpl", ["1", "2", "3"]),
    ("lgpl", "lgpl", ["2", "2 1", "3"]),
    ("agpl", "agpl", ["3"]),
    ("mpl", "mpl", ["1 0", "1 1", "2 0"]),
    ("epl", "epl", ["1 0", "2 0"]),
    ("cddl", "cddl", ["1 0", "1 1"]),
    ("eupl", "eupl", ["1 0", "1 1", "1 2"]),
    ("gfdl", "gfdl", ["1 1", "1 2", "1 3"]),
    ("ofl", "ofl", ["1 0", "1 1"]),
    ("odbl", "odbl", ["1 0"]),
    ("wtfpl", "wtfpl", ["2"]),
    ("apache", "apache", ["1 0", "1 1", "2 0"]),
]
# Names that mean a licence only after words such as "licensed under".
UNDER_NAMES = [("mit", "mit"), ("bsd", "bsd"), ("isc", "isc"), ("zlib", "zlib"), ("apache", "apache"), ("bsl", "boost")]
CREATIVE_COMMONS = ["by", "by sa", "by nd", "by nc", "by nc sa", "by nc nd"]
SPELLED = {"by": "attribution", "sa": "share ?alike", "nd": "no ?deriv(?:s|atives|ative works)", "nc": "non ?commercial"}
CREATIVE_COMMONS_VERSIONS = ["1 0", "2 0", "2 5", "3 0", "4 0"]
# Sentences and notices of well-known licence texts.
TEXTS = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("mit", "the above copyright notice and this permission notice shall be included"),
    ("bsd", "redistribution and use in source and binary forms with or without modification"),
    ("bsd", "neither the name of .{1,80} nor the names of its contributors"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose"),
    ("apache", "unless required by applicable law or agreed to in writing software"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
    ("zlib", "this software is provided as is without any express or implied warranty"),
    ("apache", "you may not use this file except in compliance with the license"),
    ("apache", "licensed to the apache software foundation asf under one or more contributor license agreements"),
    ("mit", "the software is provided as is without warranty of any kind express or implied"),
    ("bsd", "redistributions of source code must retain the above copyright notice"),
    ("bsd", "redistributions in binary form must reproduce the above copyright notice"),
    ("bsd", "this software is provided by the copyright holders and contributors as is"),
    ("gpl", "this program is free software you can redistribute it and or modify it"),
    ("gpl", "you should have received a copy of the gnu general public license"),
    ("lgpl", "you should have received a copy of the gnu lesser general public license"),
    ("agpl", "you should have received a copy of the gnu affero general public license"),
    ("lgpl", "gnu library general public license"),
    ("epl", "this program and the accompanying materials are made available under the terms of the eclipse public license"),
    ("zlib", "altered source versions must be plainly marked as such"),
    ("zlib", "the origin of this software must not be misrepresented"),
    ("bsl", "permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("postgresql", "permission to use copy modify and distribute this software and its documentation for any purpose"),
    ("public-domain", "(?:released|dedicated|placed) (?:in|into|to) the public domain"),
    ("cc0", "(?:cc0|cc zero)(?: 1 0)?"),
    ("copyright", "copyright (?:c )?(?:19|20)[0-9]{2}"),
]
# Phrases that count wherever their words stand together.
BASE = [("cc-by", "cc by"), ("gpl", "general public license"), ("reserved", "all rights reserved")]
BASE_PRIORITY = 9

# A text without any of these has no licence statement.
STEMS = ["licen", "reserved", "copyright", "public domain", "cc0", "permission", "redistribut", "warrant", "spdx",
         "notice", "cc zero", "nor the names", "required by", "apache", "creativecommons", "free software", "source versions",
         "misrepresented", "unencumbered"]
# The same for words that a text may part by any signs, and for short names, which other words hold too.
SPACED_STEMS = (rf"cc{GAP}by|creative{GAP}commons|(?:released|distributed|available|published){GAP}under"
                rf"|(?<![a-z0-9])(?:{'|'.join(label for label, _, _ in SHORT_NAMES)})(?![a-z])|(?<![a-z0-9])(?:{'|'.join(label for label, _, _ in SHORT_NAMES)})v[0-9]")


UNDER = r"(?:licensed|released|distributed|available|published) under(?: the terms of)?(?: an?| the)?"


def _number(version: str) -> str:
    """A version as a pattern; a last zero can be left out or added."""
    return f"{version.removesuffix(' 0')}(?: 0)?"


def signature_rules() -> list[Rule]:
    """All rules in order: licence texts, versioned names, names, then single phrases."""
    licence, rules = r"licen[sc]e[sd]?", []
    for label, text in TEXTS:
        keyword = max((w for w in text.split() if w.isalpha()), key=len, default="cc")
        rules.append(Rule(label, keyword if label not in ("cc0", "public-domain") else {"cc0": "cc", "public-domain": "domain"}[label], text, 0, 0.95))
    for label, keyword, name, versions in FAMILIES:
        for version in versions:
            rules.append(Rule(f"{label}-{version.replace(' ', '.')}", keyword, rf"{name} {licence}(?: version)? (?:v ?)?{_number(version)}", 1, 1.0))
            rules.append(Rule(f"{label}-{version.replace(' ', '.')}", label.split("-")[0], rf"spdx license identifier {label.replace('-', ' ')} {version}(?: only| or later)?", 1, 1.0))
        named = name if label == "unlicense" else rf"{name} {licence}"
        rules.append(Rule(label, keyword, rf"{UNDER} {named}", 2, 0.9))
        rules.append(Rule(label, keyword, named, 3, 0.8))
        rules.append(Rule(label, label.split("-")[0], rf"spdx license identifier {label.replace('-', ' ')}", 2, 1.0))
    for label, name, versions in SHORT_NAMES:
        for version in versions:
            rules.append(Rule(f"{label}-{version.replace(' ', '.')}", name, rf"(?:gnu )?{name}(?: {licence})?(?: version)? ?(?:v ?)?{_number(version)}(?: only| or later)?", 1, 1.0))
        if label != "apache":
            rules.append(Rule(label, name, rf"(?:{UNDER} )?(?:gnu )?{name}(?: {licence})?", 3, 0.8))
    rules += [Rule(label, name, rf"{UNDER} {name}", 3, 0.8) for label, name in UNDER_NAMES]
    rules.append(Rule("creative-commons", "creative commons", rf"creative commons(?: {licence})?", 3, 0.8))
    rules.append(Rule("cc0", "creative commons", r"creative commons (?:zero|cc0)(?: 1 0)?", 1, 1.0))
    for kind in CREATIVE_COMMONS:
        label = f"cc-{kind.replace(' ', '-')}"
        spelled = "creative commons " + " ".join(SPELLED[part] for part in kind.split())
        rules.append(Rule(label, "creative commons attribution", spelled, 2, 0.9))
        for version in CREATIVE_COMMONS_VERSIONS:
            rules.append(Rule(f"{label}-{version.replace(' ', '.')}", "creative commons attribution", rf"{spelled}(?: {licence})?(?: version)? (?:v ?)?{version}", 1, 1.0))
            address = f"creativecommons org licenses {kind} {version}"
            rules.append(Rule(f"{label}-{version.replace(' ', '.')}", address, address, 1, 1.0))
        for version in CREATIVE_COMMONS_VERSIONS:
            rules.append(Rule(f"{label}-{version.replace(' ', '.')}", f"cc {kind} {version}", f"cc {kind} {version}", 1, 1.0))
        rules.append(Rule(label, f"cc {kind}", rf"(?:licensed|released|available) under (?:a )?cc {kind}", 2, 0.9))
    return rules + [Rule(label, text, text, BASE_PRIORITY, 0.6) for label, text in BASE]


def _lower(text: Column) -> Column:
    """A-Z in lower case and nothing else, as words beyond ASCII must stay as they are."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _found(rule: Column, words: Column) -> Column:
    """All places of a rule in ``words`` (single spaces, also at both ends) as word intervals.
    The text between the hits tells where they begin."""
    pattern = F.concat(F.lit("(?<= )(?:"), rule["pattern"], F.lit(")(?= )"))
    hits, between = F.regexp_extract_all(words, pattern, F.lit(0)), F.split(words, pattern)
    start = lambda seen, i: seen["at"] + _spaces(F.element_at(between, i))
    step = lambda seen, i: F.struct(
        (start(seen, i) + _spaces(F.element_at(hits, i))).alias("at"),
        F.concat(seen["out"], F.array(F.struct(
            rule["label"].alias("label"), rule["priority"].alias("priority"), rule["confidence"].alias("confidence"),
            (start(seen, i) - 1).cast("long").alias("first_word"),
            (start(seen, i) - 1 + _spaces(F.element_at(hits, i))).cast("long").alias("last_word")))).alias("out"))
    none = F.expr("CAST(array() AS array<struct<label:string,priority:int,confidence:double,first_word:bigint,last_word:bigint>>)")
    return F.when(F.size(hits) > 0, F.aggregate(
        F.sequence(F.lit(1), F.size(hits)), F.struct(F.lit(0).alias("at"), none.alias("out")), step, lambda seen: seen["out"])).otherwise(none)


def scan_licenses(docs: DataFrame, text: str = "text", rules: list[Rule] | None = None) -> DataFrame:
    """``docs`` with ``n_words`` and ``detections``: an array of (label, priority, confidence,
    first_word, last_word, suppressed) in the order of their places, words counted from 0.

    A detection is suppressed if its words lie within those of one with the same or a better
    priority. Only texts with a licence stem are looked at closely, and only rules whose keyword
    a text holds are tried on it. NULL and empty texts have no words; input columns named like the
    new ones are replaced. Everything runs within each row, without a shuffle."""
    rules = signature_rules() if rules is None else rules
    whole = F.coalesce(docs[text].cast("string"), F.lit(""))
    by_keyword: dict[str, list[Column]] = {}
    for r in rules:
        by_keyword.setdefault(f" {r.keyword}", []).append(F.struct(
            F.lit(r.label).alias("label"), F.lit(r.pattern).alias("pattern"), F.lit(r.priority).alias("priority"), F.lit(r.confidence).alias("confidence")))
    table = F.array(*[F.struct(F.lit(k).alias("keyword"), F.array(*of).alias("rules")) for k, of in by_keyword.items()])
    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in ("n_words", "detections")], whole.alias("_whole"))
    counted = kept.withColumn("_lower", _lower(F.col("_whole"))).withColumn("n_words", F.regexp_count("_lower", F.lit(WORD)).cast("long"))
    stems = reduce(lambda a, b: a | b, [F.contains("_lower", F.lit(stem)) for stem in STEMS] + [F.col("_lower").rlike(SPACED_STEMS)])
    gaps = F.regexp_replace(F.concat(F.lit(" "), F.col("_lower"), F.lit(" ")), GAP, " ")
    gated = counted.withColumn("_words", F.when(stems, gaps)).drop("_whole", "_lower")
    tried = gated.withColumn("_tried", F.flatten(F.transform(F.filter(table, lambda k: F.contains("_words", k["keyword"])), lambda k: k["rules"])))
    ordered = F.sort_array(F.transform(
        F.flatten(F.transform("_tried", lambda r: _found(r, F.col("_words")))),
        lambda d: F.struct(d["first_word"].alias("first_word"), (-d["last_word"]).alias("end"), d["priority"].alias("priority"),
                           d["label"].alias("label"), d["confidence"].alias("confidence"))))
    found = tried.withColumn("_found", ordered)
    return found.withColumn("detections", _suppress(F.col("_found"), max([r.priority for r in rules], default=0))).drop("_words", "_tried", "_found")


def _suppress(found: Column, worst: int) -> Column:
    """Mark contained detections in one pass. ``found`` is ordered by first word, longest first,
    so whatever contains a detection comes before it; ``reach[p]`` is the last word so far of
    detections with priority ``p`` or better."""
    kind = "struct<label:string,priority:int,confidence:double,first_word:bigint,last_word:bigint,suppressed:boolean>"
    start = F.struct(F.array_repeat(F.lit(-1).cast("long"), worst + 1).alias("reach"), F.expr(f"CAST(array() AS array<{kind}>)").alias("out"))

    def step(seen: Column, d: Column) -> Column:
        marked = F.struct(d["label"].alias("label"), d["priority"].alias("priority"), d["confidence"].alias("confidence"), d["first_word"].alias("first_word"),
                          (-d["end"]).alias("last_word"), (F.get(seen["reach"], d["priority"]) >= -d["end"]).alias("suppressed"))
        return F.struct(F.transform(seen["reach"], lambda r, p: F.when(p >= d["priority"], F.greatest(r, -d["end"])).otherwise(r)).alias("reach"),
                        F.concat(seen["out"], F.array(marked)).alias("out"))

    return F.aggregate(F.coalesce(found, F.expr("CAST(array() AS array<struct<first_word:bigint,end:bigint,priority:int,label:string,confidence:double>>)")),
                       start, step, lambda seen: seen["out"])


def scan_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Licence statements of every document: places of the base phrases, and all labels."""
    found = scan_licenses(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"))
    base = F.filter("detections", lambda d: d["priority"] == BASE_PRIORITY)
    valid = F.filter("detections", lambda d: ~d["suppressed"] | (d["priority"] == BASE_PRIORITY))
    labels = lambda of: F.array_join(F.array_sort(F.array_distinct(F.transform(of, lambda d: d["label"]))), ",")
    starts = F.transform(base, lambda d: d["first_word"])
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"), labels(valid).alias("labels"),
        F.coalesce(F.array_max(F.transform(valid, lambda d: d["confidence"])), F.lit(0.0)).alias("score"))
