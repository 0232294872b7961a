"""License detection by ordered signature rules.

Texts are reduced to lower-case words.  A rule is a regular expression over those
words with a keyword that must occur first; most texts hold no keyword and run
no expression.  Where detections overlap, one inside another goes, and of two
that overlap in part the rule named first stays.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castlake.llm.text import documents, free_name

#: Phrases whose places are counted whatever the other rules find.
BASE = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Label: keyword, name as an expression over lower-case words.
NAMES = {
    "mit": ("mit", "mit"), "apache-2": ("apache", "apache(?: software)?(?: license)?(?: version)? 2(?: 0)?"),
    "apache-1.1": ("apache", "apache(?: software)?(?: license)?(?: version)? 1 1"),
    "gpl-2": ("general public", "gnu general public license(?: gpl)?(?: version| v)? ?2(?: 0)?"),
    "gpl-3": ("general public", "gnu general public license(?: gpl)?(?: version| v)? ?3(?: 0)?"),
    "gpl": ("general public", "(?:gnu )?general public license"),
    "lgpl-2.1": ("lesser", "(?:gnu )?lesser general public license(?: lgpl)?(?: version| v)? ?2 1"),
    "lgpl-3": ("lesser", "(?:gnu )?lesser general public license(?: lgpl)?(?: version| v)? ?3(?: 0)?"),
    "lgpl": ("lesser", "(?:gnu )?lesser general public license"),
    "agpl-3": ("affero", "(?:gnu )?affero general public license(?: agpl)?(?: version| v)? ?3(?: 0)?"),
    "agpl": ("affero", "(?:gnu )?affero general public license"),
    "gfdl": ("documentation", "(?:gnu )?free documentation license"),
    "bsd-2": ("bsd", "(?:bsd 2 clause|2 clause bsd|two clause bsd|simplified bsd|freebsd)"),
    "bsd-3": ("bsd", "(?:bsd 3 clause|3 clause bsd|three clause bsd|new bsd|modified bsd)"),
    "bsd-4": ("bsd", "(?:bsd 4 clause|4 clause bsd|original bsd)"), "bsd": ("bsd", "bsd"), "isc": ("isc", "isc"),
    "mpl-1.1": ("mozilla", "mozilla public license(?: version| v)? ?1 1"),
    "mpl-2": ("mozilla", "mozilla public license(?: version| v)? ?2(?: 0)?"), "mpl": ("mozilla", "mozilla public license"),
    "epl-1": ("eclipse", "eclipse public license(?: version| v)? ?1(?: 0)?"),
    "epl-2": ("eclipse", "eclipse public license(?: version| v)? ?2(?: 0)?"), "epl": ("eclipse", "eclipse public license"),
    "cddl": ("common development", "common development and distribution license"), "cpl": ("common public", "common public license"),
    "eupl": ("european", "european union public licen[cs]e"), "artistic-2": ("artistic", "artistic license 2(?: 0)?"),
    "artistic": ("artistic", "artistic license"), "boost": ("boost", "boost software license"), "zlib": ("zlib", "zlib(?: libpng)?"),
    "psf": ("python", "(?:python software foundation|psf)"), "ofl": ("open font", "(?:sil )?open font license"), "wtfpl": ("wtfpl", "wtfpl"),
    "unlicense": ("unlicense", "unlicense"), "openssl": ("openssl", "openssl"), "ms-pl": ("microsoft", "microsoft public license"),
    "ms-rl": ("microsoft", "microsoft reciprocal license"), "postgresql": ("postgresql", "postgresql"), "ruby": ("ruby", "ruby"),
    "vim": ("vim", "vim"), "php": ("php", "php(?: license)?(?: version)? 3(?: 0 1| 01)?"), "json": ("json", "json"), "ncsa": ("ncsa", "(?:university of illinois )?ncsa"),
    "odbl": ("open database", "open database license"), "odc-by": ("open data commons", "open data commons attribution"),
    "pddl": ("public domain", "public domain dedication and license"), "cc0": ("cc0", "cc0(?: 1 0)?"),
    "cc-by": ("cc by", "cc by"), "cc-by-sa": ("cc by", "cc by sa"), "cc-by-nd": ("cc by", "cc by nd"), "cc-by-nc": ("cc by", "cc by nc"),
    "cc-by-nc-sa": ("cc by", "cc by nc sa"), "cc-by-nc-nd": ("cc by", "cc by nc nd"),
}
#: Long names of the attribution licenses, with "creative commons" before them.
LONG_NAMES = {
    "cc-by": "attribution", "cc-by-sa": "attribution share ?alike", "cc-by-nd": "attribution no ?deriv(?:ative)?s",
    "cc-by-nc": "attribution non ?commercial", "cc-by-nc-sa": "attribution non ?commercial share ?alike",
    "cc-by-nc-nd": "attribution non ?commercial no ?deriv(?:ative)?s", "cc0": "(?:zero|cc0)",
}
VERSION = "(?: ?v(?:ersion)?)? ?"
#: Short names that say enough alone: label, keyword, name.  Versions stand apart or are joined to the name.
SHORT = (
    ("gpl-2", "gpl", f"(?:gnu )?gpl{VERSION}2(?: 0)?"), ("gpl-3", "gpl", f"(?:gnu )?gpl{VERSION}3(?: 0)?"), ("gpl", "gpl", r"(?:gnu )?gpl(?:v?\d+)?"),
    ("lgpl-2.1", "lgpl", f"(?:gnu )?lgpl{VERSION}2 ?1"), ("lgpl-3", "lgpl", f"(?:gnu )?lgpl{VERSION}3(?: 0)?"), ("lgpl", "lgpl", r"(?:gnu )?lgpl(?:v?\d+)?"),
    ("agpl-3", "agpl", f"(?:gnu )?agpl{VERSION}3(?: 0)?"), ("agpl", "agpl", r"(?:gnu )?agpl(?:v?\d+)?"), ("gfdl", "gfdl", r"(?:gnu )?gfdl(?:v?\d+)?"),
    ("mpl-1.1", " mpl", f"mpl{VERSION}1 ?1"), ("mpl-2", " mpl", f"mpl{VERSION}2(?: 0)?"),
    ("epl-1", " epl", f"epl{VERSION}1(?: 0)?"), ("epl-2", " epl", f"epl{VERSION}2(?: 0)?"),
    ("cddl", "cddl", r"cddl(?:v?\d+)?"), ("eupl", " eupl", r"eupl(?:v?\d+)?"), ("odbl", " odbl", "odbl"), ("pddl", " pddl", "pddl"),
)
#: Short names that mean other things too and count only in one of the forms.
STATED = (
    ("mpl", " mpl", "mpl"), ("epl", " epl", "epl"), ("cpl", " cpl", r"cpl(?:v?\d+)?"), ("ofl", " ofl", "(?:sil )?ofl"), ("boost", " bsl 1 0", "bsl 1 0"),
    ("artistic-2", " artistic 2", "artistic 2(?: 0)?"), ("psf", " python 2 0", "python 2 0"), ("odc-by", " odc by", "odc by"),
    ("ms-pl", " ms pl", "ms pl"), ("ms-rl", " ms rl", "ms rl"),
)
PUBLISHED = "general public license as published by the free software foundation(?: either)? version"
#: Sentences of license texts and notices that need not name the license: label, keyword, expression.
BODIES = (
    ("mit", "permission is hereby granted", "permission is hereby granted free of charge"),
    ("boost", "permission is hereby granted", "permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("ofl", "permission is hereby granted", "permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("bsd", "redistribution and use", "redistribution and use in source and binary forms"),
    ("bsd-3", "neither the name", r"neither the names? of (?:\S+ ){1,40}?may be used to endorse or promote products"),
    ("bsd-4", "all advertising materials", "all advertising materials mentioning features or use of this software"),
    ("isc", "permission to use copy", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee"),
    ("postgresql", "permission to use copy", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement"),
    ("zlib", "permission is granted to anyone", "permission is granted to anyone to use this software for any purpose"),
    ("unlicense", "free and unencumbered", "free and unencumbered software released into the public domain"),
    ("apache-2", "terms and conditions for use", "terms and conditions for use reproduction and distribution"),
    ("cc0", "associated a work with this deed", "associated a work with this deed has dedicated the work to the public domain"),
    ("gpl-2", "general public", f"gnu {PUBLISHED} 2"), ("gpl-3", "general public", f"gnu {PUBLISHED} 3"),
    ("lgpl-2.1", "lesser", f"gnu lesser {PUBLISHED} 2 1"), ("lgpl-3", "lesser", f"gnu lesser {PUBLISHED} 3"), ("agpl-3", "affero", f"gnu affero {PUBLISHED} 3"),
)
#: Names that are also those of programs and formats, which things run or are available under.
PROGRAMS = ("ruby", "vim", "php", "json", "postgresql", "openssl")
#: Names that are also those of servers, systems and institutions.
OWNERS = (*PROGRAMS, "mit", "apache-2", "apache-1.1", "bsd", "isc", "ncsa", "zlib", "psf")
GIVEN = "(?:released|distributed|available|published|provided|shared) under "
#: Forms a name is stated in, surest first: how sure, expression around the name, labels whose name needs the word license in or behind it.
FORMS = ((1.0, "spdx license identifier {0}", ()),
         (0.95, f"(?:licen[cs]ed under |{GIVEN})(?:the )?(?:terms of )?(?:the |an? )?{{0}}(?: licen[cs]e)?", PROGRAMS),
         (0.9, "under (?:the )?(?:terms of )?(?:the |an? )?{0}(?: licen[cs]e)?", OWNERS),
         (0.8, "{0} licen[cs]ed?", ()), (0.5, "licen[cs]e (?:is )?{0}", PROGRAMS))
CALLED_LICENSE = "(?:(?<= licen[cs]e.{0,14})|(?= licen[cs]e ))"
#: Names that say enough alone.
PLAIN = ("licen", "cc", "creative commons", "wtfpl")
ANY = "|".join([GIVEN, "licen[cs]|spdx| cc |cc0|creative commons|general public|public domain|wtfpl|copyleft",
                *dict.fromkeys(keyword for _, keyword, _ in (*SHORT, *STATED, *BODIES))])
RULE = "struct<rank:int,label:string,base:boolean,score:double,keyword:string,pattern:string>"


def signature_rules() -> list[dict]:
    """All rules in order: base phrases, sentences of license texts, then every form of every name."""
    rules = [(label, True, 1.0, phrase, phrase) for phrase, label in BASE.items()]
    named = [(label, keyword, name) for label, (keyword, name) in NAMES.items()]
    named += [(label, "creative commons", f"creative commons {name}") for label, name in LONG_NAMES.items()]
    named += [*SHORT, *STATED]
    rules += [(label, False, 0.9, keyword, sentence) for label, keyword, sentence in BODIES]
    rules += [(label, False, score, keyword, form.format(name + CALLED_LICENSE * (label in unsure)))
              for score, form, unsure in FORMS for label, keyword, name in named]
    rules += [(label, False, 0.4, keyword, name + CALLED_LICENSE * (label in OWNERS)) for label, keyword, name in named if any(part in name for part in PLAIN) or (label, keyword, name) in SHORT]
    return [{"rank": rank, "label": label, "base": base, "score": score, "keyword": keyword, "pattern": f" ({pattern})(?= )"}
            for rank, (label, base, score, keyword, pattern) in enumerate(rules)]


def _places(text: Column, rule: Column) -> Column:
    """Detections of one rule: its matches are marked in the text, and the marked words give first and last place."""
    marked = F.split(F.regexp_replace(text, rule["pattern"], F.lit(" \x01$1\x02")), " ")
    first = F.filter(F.transform(marked, lambda word, at: F.when(word.startswith("\x01"), at - 1)), lambda at: at.isNotNull())
    last = F.filter(F.transform(marked, lambda word, at: F.when(word.endswith("\x02"), at)), lambda at: at.isNotNull())
    return F.transform(F.arrays_zip(first.alias("first"), last.alias("last")), lambda place: F.struct(
        place["first"].alias("first"), (-place["last"]).alias("until"), rule["rank"].alias("rank"), rule["label"].alias("label"),
        rule["base"].alias("base"), rule["score"].alias("score")))


def _resolve(found: Column) -> Column:
    """Of detections in order of start, longest first: drops those inside another, and the later rule of two that overlap."""
    def step(kept: Column, item: Column) -> Column:
        last = F.get(kept, F.size(kept) - 1)
        return (F.when((F.size(kept) == 0) | (item["first"] >= -last["until"]), F.concat(kept, F.array(item)))
                .when((-item["until"] > -last["until"]) & (item["rank"] < last["rank"]),
                      F.concat(F.slice(kept, F.lit(1), F.size(kept) - 1), F.array(item)))
                .otherwise(kept))
    return F.aggregate(found, F.filter(found, lambda _: F.lit(False)), step)


def find_licenses(docs: DataFrame, text: str = "text", into: str = "licenses") -> DataFrame:
    """``docs`` with a struct over each whole text (null: empty).

    n_words; base: all places of the base phrases; found: the detections left
    after overlaps are resolved.  A detection has first (its first word, from 0),
    until (minus the word after its last), rank, label, base and score.  The
    struct's name gets ``_`` behind it while ``docs`` has a column of that name.
    """
    into = free_name(docs, into)
    plain, every = free_name(docs, "_plain"), free_name(docs, "_every")
    # Lower case outside A-Z leaves word characters word characters.
    spaced = F.trim(F.regexp_replace(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))
    rules = F.from_json(F.lit(json.dumps(signature_rules())), f"array<{RULE}>")
    near = F.filter(rules, lambda rule: F.contains(F.col(plain), rule["keyword"]) & F.rlike(F.col(plain), rule["pattern"]))
    hits = F.flatten(F.transform(near, lambda rule: _places(F.col(plain), rule)))
    none = F.array().cast("array<struct<first:int,until:int,rank:int,label:string,base:boolean,score:double>>")
    words = F.when(F.col(plain) == "  ", F.lit(0)).otherwise(
        F.length(plain) - F.length(F.replace(F.col(plain), F.lit(" "), F.lit(""))) - 1)
    return (docs.withColumn(plain, F.concat(F.lit(" "), spaced, F.lit(" ")))
            .withColumn(every, F.when(F.col(plain).rlike(ANY), F.sort_array(hits)).otherwise(none))
            .withColumn(into, F.struct(words.cast("long").alias("n_words"),
                                       F.filter(every, lambda item: item["base"]).alias("base"),
                                       F.when(F.size(every) > 0, _resolve(F.col(every))).otherwise(none).alias("found")))
            .drop(plain, every))


def document_licenses(spark: SparkSession, dataset: str) -> DataFrame:
    """License labels and the places of the base phrases of every document."""
    found = find_licenses(documents(spark, dataset).select("doc_id", "text"))
    base, kept = F.col("licenses.base"), F.col("licenses.found")
    first = F.transform(base, lambda item: item["first"])
    names = lambda *items: F.array_join(F.sort_array(F.array_distinct(F.concat(*(
        F.transform(item, lambda one: one["label"]) for item in items)))), ",")
    return found.select(
        "doc_id", "licenses.n_words", F.size(base).cast("long").alias("n_base"), F.array_min(first).cast("long").alias("first_word"),
        F.array_max(first).cast("long").alias("last_word"), names(base).alias("base_labels"), names(base, kept).alias("labels"),
        F.coalesce(F.array_max(F.transform(kept, lambda item: item["score"])), F.lit(0.0)).alias("score"))
