"""License scan: ordered signature rules with a keyword prefilter and suppression of contained detections.

A rule is a regular expression for one way of naming one license, such as ``released under the terms of the
MIT license``. Rules are built from the license names below and the phrasings licenses are announced with,
which gives some hundreds; others find short names such as ``GPLv3`` and the sentences of the licenses themselves. A text meets only the rules whose keyword it holds, along with the word that every
match of the phrasing has, and each rule reports all its matches. Where detections overlap, one that lies inside another of the
same or a higher priority is dropped, so ``BSD 3-clause license`` is not reported as plain ``BSD`` too.

Everything runs as Spark expressions. Words are runs of ASCII letters and digits and of all non-ASCII
characters; letters A-Z count as a-z.

Defined results: null texts count as empty and have no words and no labels; repeated rows are scanned each;
rows without ``doc_id`` get the base phrases only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Phrases that are always reported, with their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Label, keyword that every text naming the license holds, and the expression for its name.
LICENSES = (
    ("mit", "mit", r"(the )?mit"),
    ("apache-2", "apache", r"(the )?apache( software)?( license)?,?( version| v)? ?2(\.0)?"),
    ("apache-1.1", "apache", r"(the )?apache( software)?( license)?,?( version| v)? ?1\.1"),
    ("gpl", "gnu", r"(the )?gnu (general public|gpl)"),
    ("gpl-2", "gnu", r"(the )?gnu (general public|gpl)( license)?,?( version| v)? ?2(\.0)?"),
    ("gpl-3", "gnu", r"(the )?gnu (general public|gpl)( license)?,?( version| v)? ?3(\.0)?"),
    ("lgpl", "lesser", r"(the )?(gnu )?lesser general public"),
    ("lgpl-2.1", "lesser", r"(the )?(gnu )?lesser general public( license)?,?( version| v)? ?2\.1"),
    ("lgpl-3", "lesser", r"(the )?(gnu )?lesser general public( license)?,?( version| v)? ?3(\.0)?"),
    ("agpl-3", "affero", r"(the )?(gnu )?affero general public( license)?(,?( version| v)? ?3(\.0)?)?"),
    ("fdl", "documentation", r"(the )?gnu free documentation"),
    ("bsd", "bsd", r"(the |a )?bsd"),
    ("bsd-2", "bsd", r"(the |a )?(simplified bsd|bsd[- ]2[- ]clause|2[- ]clause bsd)"),
    ("bsd-3", "bsd", r"(the |a )?(new bsd|modified bsd|bsd[- ]3[- ]clause|3[- ]clause bsd)"),
    ("isc", "isc", r"(the )?isc"),
    ("mpl-1.1", "mozilla", r"(the )?mozilla public( license)?,?( version| v)? ?1\.1"),
    ("mpl-2", "mozilla", r"(the )?mozilla public( license)?(,?( version| v)? ?2(\.0)?)?"),
    ("epl-1", "eclipse", r"(the )?eclipse public( license)?,?( version| v|[- ]) ?1(\.0)?"),
    ("epl-2", "eclipse", r"(the )?eclipse public( license)?(,?( version| v|[- ]) ?2(\.0)?)?"),
    ("cddl", "distribution", r"(the )?common development and distribution"),
    ("cpl-1", "common", r"(the )?common public"),
    ("artistic-2", "artistic", r"(the )?artistic( license)?,?( version| v)? ?2(\.0)?"),
    ("artistic-1", "artistic", r"(the )?artistic"),
    ("boost-1", "boost", r"(the )?boost software"),
    ("zlib", "zlib", r"(the )?zlib(/libpng)?"),
    ("python-2", "python", r"(the )?python software foundation"),
    ("python-2", "psf", r"(the )?psf"),
    ("postgresql", "postgresql", r"(the )?postgresql"),
    ("php-3", "php", r"(the )?php"),
    ("ruby", "ruby", r"(the )?ruby"),
    ("unlicense", "unlicense", r"(the )?unlicense"),
    ("wtfpl", "public", r"(the )?do what the fuck you want to public"),
    ("ofl-1.1", "font", r"(the )?(sil )?open font"),
    ("odbl", "database", r"(the )?open database"),
    ("odc-by", "commons", r"(the )?open data commons attribution"),
    ("eupl-1.2", "european", r"(the )?european union public"),
    ("cecill", "cecill", r"(the )?cecill"),
    ("ms-pl", "microsoft", r"(the )?microsoft public"),
    ("ms-rl", "microsoft", r"(the )?microsoft reciprocal"),
    ("sspl-1", "server", r"(the )?server side public"),
    ("busl-1.1", "business", r"(the )?business source"),
    ("elastic-2", "elastic", r"(the )?elastic"),
    ("cc0", "cc0", r"(the )?cc0( 1\.0)?( universal)?"),
    ("cc-by", "cc", r"(a |the )?cc[- ]by([- ][1-4]\.0)?"),
    ("cc-by-sa", "cc", r"(a |the )?cc[- ]by[- ]sa([- ][1-4]\.0)?"),
    ("cc-by-nd", "cc", r"(a |the )?cc[- ]by[- ]nd([- ][1-4]\.0)?"),
    ("cc-by-nc", "cc", r"(a |the )?cc[- ]by[- ]nc([- ][1-4]\.0)?"),
    ("cc-by-nc-sa", "cc", r"(a |the )?cc[- ]by[- ]nc[- ]sa([- ][1-4]\.0)?"),
    ("cc-by-nc-nd", "cc", r"(a |the )?cc[- ]by[- ]nc[- ]nd([- ][1-4]\.0)?"),
    ("cc-by", "creative", r"(a |the )?creative commons attribution"),
    ("cc-by-sa", "creative", r"(a |the )?creative commons attribution[- ]share[- ]?alike"),
)

#: Label, keyword and expression of each license's SPDX identifier.
IDENTIFIERS = (
    ("mit", "mit", r"mit"),
    ("apache-2", "apache", r"apache-2\.0"),
    ("apache-1.1", "apache", r"apache-1\.1"),
    ("gpl", "gpl", r"gpl-1\.0"),
    ("gpl-2", "gpl", r"gpl-2\.0"),
    ("gpl-3", "gpl", r"gpl-3\.0"),
    ("lgpl", "lgpl", r"lgpl-2\.0"),
    ("lgpl-2.1", "lgpl", r"lgpl-2\.1"),
    ("lgpl-3", "lgpl", r"lgpl-3\.0"),
    ("agpl-3", "agpl", r"agpl-3\.0"),
    ("fdl", "gfdl", r"gfdl-1\.[1-3](-(no-)?invariants)?"),
    ("bsd", "bsd", r"bsd-4-clause"),
    ("bsd-2", "bsd", r"bsd-2-clause"),
    ("bsd-3", "bsd", r"bsd-3-clause"),
    ("isc", "isc", r"isc"),
    ("mpl-1.1", "mpl", r"mpl-1\.1"),
    ("mpl-2", "mpl", r"mpl-2\.0(-no-copyleft-exception)?"),
    ("epl-1", "epl", r"epl-1\.0"),
    ("epl-2", "epl", r"epl-2\.0"),
    ("cddl", "cddl", r"cddl-1\.[01]"),
    ("cpl-1", "cpl", r"cpl-1\.0"),
    ("artistic-1", "artistic", r"artistic-1\.0(-perl|-cl8)?"),
    ("artistic-2", "artistic", r"artistic-2\.0"),
    ("boost-1", "bsl", r"bsl-1\.0"),
    ("zlib", "zlib", r"zlib"),
    ("python-2", "python", r"python-2\.0(\.1)?"),
    ("python-2", "psf", r"psf-2\.0"),
    ("postgresql", "postgresql", r"postgresql"),
    ("php-3", "php", r"php-3\.01?"),
    ("ruby", "ruby", r"ruby"),
    ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("ofl-1.1", "ofl", r"ofl-1\.1(-(no-)?rfn)?"),
    ("odbl", "odbl", r"odbl-1\.0"),
    ("odc-by", "odc", r"odc-by-1\.0"),
    ("eupl-1.2", "eupl", r"eupl-1\.2"),
    ("cecill", "cecill", r"cecill-([12]\.[01]|b|c)"),
    ("ms-pl", "ms-pl", r"ms-pl"),
    ("ms-rl", "ms-rl", r"ms-rl"),
    ("sspl-1", "sspl", r"sspl-1\.0"),
    ("busl-1.1", "busl", r"busl-1\.1"),
    ("elastic-2", "elastic", r"elastic-2\.0"),
    ("cc0", "cc0", r"cc0-1\.0"),
    *((f"cc-{k}", "cc", rf"cc-{k}-[1-4]\.[05](-[a-z]{{2,3}})?") for k in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")),
)

#: Label, keyword, a further word that every match holds, and expression of short names and of sentences that only
#: the text of one license has. A space stands for any gap between words, such as a line break in a comment.
SENTENCES = (
    ("gpl-2", "gpl", "2", r"(gnu )?gpl[-\s]?(v\.?\s?|version\s)?2(\.0)?"),
    ("gpl-3", "gpl", "3", r"(gnu )?gpl[-\s]?(v\.?\s?|version\s)?3(\.0)?"),
    ("lgpl-2.1", "lgpl", "2.1", r"(gnu )?lgpl[-\s]?(v\.?\s?|version\s)?2\.1"),
    ("lgpl-3", "lgpl", "3", r"(gnu )?lgpl[-\s]?(v\.?\s?|version\s)?3(\.0)?"),
    ("agpl-3", "agpl", "3", r"(gnu )?agpl[-\s]?(v\.?\s?|version\s)?3(\.0)?"),
    ("gpl-2", "gnu", "1991", r"gnu general public license version 2 june 1991"),
    ("gpl-3", "gnu", "2007", r"gnu general public license version 3 29 june 2007"),
    ("mit", "permission", "granted", r"permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("boost-1", "permission", "granted", r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("isc", "permission", "granted", r"permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "redistribution", "binary", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3", "endorse", "neither", r"neither the name of [^.;]{1,200} may be used to endorse or promote products"),
    ("zlib", "misrepresented", "software", r"the origin of this software must not be misrepresented"),
    ("unlicense", "unencumbered", "software", r"this is free and unencumbered software released into the public domain"),
    ("mpl-2", "mozilla", "source", r"this source code form is subject to the terms of the mozilla public license v 2\.0"),
)

#: Priority and confidence of short names and sentences.
SENTENCE_RANK = (4, 0.95)

#: What stands before a license in an SPDX line, which may join up to ten. Java's look-behind takes no repeated
#: group that holds alternatives, so the group is written out.
SPDX_BEFORE = (
    r"spdx-license-identifier:[ \t(]{0,9}"
    + r"(?:[a-z0-9.+:-]{1,60}[ )]{1,9}(?:and|or|with)[ (]{1,9})?" * 9
)

SPDX = "(?={})(?<=" + SPDX_BEFORE + r"){}(\+|-only|-or-later)?"

#: Priority, confidence, a word that every match holds, and phrasing; ``{}`` stands for the license name. Higher priorities suppress lower ones.
FORMS = (
    (5, 1.0, "spdx", SPDX),
    (4, 0.95, "licen", r"licen[sc]ed (to you )?under (the terms of )?{}( international)?( (public )?licen[sc]e)?"),
    (3, 0.9, "under", r"(released|distributed|available|published|provided|made available) under (the terms of )?{}( (public )?licen[sc]e)?"),
    (3, 0.9, "licen", r"(subject to|governed by|according to|see) (the terms of )?{} licen[sc]e"),
    (2, 0.8, "licen", r"licen[sc]e: *{}"),
    (1, 0.7, "licen", r"{} (public )?licen[sc]e"),
)


def signature_rules(spark: SparkSession) -> DataFrame:
    """``(keyword, word, label, priority, confidence, pattern)``: names in every phrasing, SPDX identifiers, sentences."""
    rows = [
        (keyword, word, label, priority, confidence, rf"(?i)(?<!{WORD})" + form.replace("{}", f"(?:{name})") + rf"(?!{WORD})")
        for names, forms in ((LICENSES, FORMS), (IDENTIFIERS, FORMS[:1]))
        for label, keyword, name in names
        for priority, confidence, word, form in forms
    ]
    rows += [
        (keyword, word, label, *SENTENCE_RANK, rf"(?i)(?<!{WORD})" + sentence.replace(" ", GAP) + rf"(?!{WORD})")
        for label, keyword, word, sentence in SENTENCES
    ]
    return spark.createDataFrame(
        rows, "keyword string, word string, label string, priority int, confidence double, pattern string"
    )


def match_spans(text: Column, pattern: Column) -> Column:
    """``(start, end)`` of every match in code points: what lies between matches gives their places."""
    sizes = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.char_length)
    gaps = F.slice(F.transform(F.split(text, pattern, -1), F.char_length), F.lit(1), F.size(sizes))

    def add(done: Column, one: Column) -> Column:
        start = done["at"] + one["gap"]
        end = start + one["size"]
        span = F.struct(start.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, end: int>>").alias("spans"))
    steps = F.zip_with(gaps, sizes, lambda gap, size: F.struct(gap.alias("gap"), size.alias("size")))
    return F.aggregate(steps, none, add, lambda done: done["spans"])


def detections(documents: DataFrame) -> DataFrame:
    """``(doc_id, label, priority, confidence, start, end)``: detections left after suppression.

    ``start`` and ``end`` are code points.
    """
    def held(words: set[str]) -> Column:
        return F.array_compact(F.array(*(F.when(F.contains("low", F.lit(w)), F.lit(w)) for w in sorted(words))))

    named = (
        documents.select("doc_id", "text", F.lower("text").alias("low"))
        .where("doc_id IS NOT NULL")
        .withColumn("words", held({word for _, _, word, _ in FORMS} | {word for _, _, word, _ in SENTENCES}))
        .where(F.size("words") > 0)
        .select("doc_id", "text", "words", F.explode(held({k for _, k, _ in LICENSES + IDENTIFIERS} | {k for _, k, _, _ in SENTENCES})).alias("keyword"))
    )
    rules = F.broadcast(signature_rules(documents.sparkSession))
    raw = (
        named.join(rules, (named["keyword"] == rules["keyword"]) & F.array_contains("words", rules["word"]))
        .where(F.regexp_substr("text", F.col("pattern")).isNotNull())
        .withColumn("span", F.explode(match_spans(F.col("text"), F.col("pattern"))))
        .select("doc_id", F.struct("priority", "confidence", "span.start", "span.end", "label").alias("d"))
        .groupBy("doc_id")
        .agg(F.collect_set("d").alias("all"))
    )

    def inside(one: Column, other: Column) -> Column:
        within = (other["start"] <= one["start"]) & (one["end"] <= other["end"]) & (other["priority"] >= one["priority"])
        longer = other["end"] - other["start"] > one["end"] - one["start"]
        return within & (longer | (other["priority"] > one["priority"]))

    kept = F.filter("all", lambda one: ~F.exists("all", lambda other: inside(one, other)))
    return raw.select("doc_id", F.inline(kept))


def word_count(text: Column) -> Column:
    """Number of words; splitting at the gaps leaves an empty piece where a text begins or ends with one."""
    pieces = F.split(text, GAP, -1)
    empty = (pieces[0] == "").cast("long") + (F.element_at(pieces, -1) == "").cast("long")
    return F.greatest(F.size(pieces) - empty, F.lit(0).cast("long"))


def phrase_places(text: Column, phrase: str) -> Column:
    """``(n, first, last)``: how often the phrase's words stand consecutively, and its outermost word numbers."""
    words = phrase.split(" ")
    pattern = rf"(?i)(?<!{WORD}){GAP.join(words)}(?!{WORD})"
    parts = F.split(text, pattern, -1)

    low = F.lower(text)
    every_word = reduce(lambda a, b: a & b, (F.contains(low, F.lit(w)) for w in sorted(words, key=len, reverse=True)))
    return F.when(
        every_word & text.rlike(pattern),
        F.struct(
            (F.size(parts) - 1).cast("long").alias("n"),
            word_count(parts[0]).alias("first"),
            (word_count(text) - word_count(F.element_at(parts, -1)) - len(words)).alias("last"),
        ),
    )


def scan_licenses(documents: DataFrame) -> DataFrame:
    """One row per document: word count, base phrases with their places, labels and a confidence.

    ``(doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score)``; label lists are
    distinct, sorted and joined by commas; ``score`` is the highest confidence of a detection, 0 without any.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    columns = {f"_p{i}": phrase_places(text, phrase) for i, phrase in enumerate(PHRASES)}
    base = documents.select("doc_id", word_count(text).alias("n_words"),
                            *(c.alias(name) for name, c in columns.items()))
    labels = F.array_compact(
        F.array(*(F.when(F.col(name).isNotNull(), F.lit(label)) for name, label in zip(columns, PHRASES.values())))
    )
    found = detections(documents).groupBy("doc_id").agg(
        F.collect_set("label").alias("_more"), F.max("confidence").alias("_score")
    )
    both = F.array_union("_base", F.coalesce("_more", F.array().cast("array<string>")))
    return base.withColumn("_base", labels).join(found, "doc_id", "left").select(
        "doc_id",
        "n_words",
        reduce(lambda a, b: a + b, (F.coalesce(F.col(f"{c}.n"), F.lit(0)) for c in columns)).alias("n_base"),
        F.least(*(F.col(f"{c}.first") for c in columns)).alias("first_word"),
        F.greatest(*(F.col(f"{c}.last") for c in columns)).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("_base")), ",").alias("base_labels"),
        F.array_join(F.array_sort(both), ",").alias("labels"),
        F.when(F.size("_base") > 0, F.lit(1.0)).otherwise(F.coalesce("_score", F.lit(0.0))).alias("score"),
    )
