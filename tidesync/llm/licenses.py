"""Find licence statements in texts by ordered signature rules.

A signature is a short word pattern. It is tried only on texts that hold its
keyword, so most texts meet no pattern at all. Signatures are ordered from the
most to the least telling: an identifier tag, a name with its version, a name,
a general phrase. A detection whose words all lie inside a detection by an
earlier signature is suppressed, so "GNU General Public License, version 3"
is not also reported as some GPL of an unknown version.

Patterns run over the text's words, each with its number behind it
("under:0 the:1 mit:2 license:3 "), so that a match tells its own place.
Everything is a Spark expression.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidesync.llm.expressions import let

#: Phrases that are always counted place by place, with their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Licence families: label, keyword, names in words ("[word]" may be absent), versions.
FAMILIES = (
    ("agpl", "affero", ("gnu affero general public licen[cs]e", "affero gpl"), ("1", "3")),
    ("lgpl", "lesser", ("gnu lesser general public licen[cs]e", "lesser gpl"), ("2", "2 1", "3")),
    ("lgpl", "library", ("gnu library general public licen[cs]e",), ("2",)),
    ("gfdl", "documentation", ("gnu free documentation licen[cs]e",), ("1 1", "1 2", "1 3")),
    ("gpl", "general", ("gnu general public licen[cs]e", "general public licen[cs]e"), ("1", "2", "3")),
    ("apache", "apache", ("apache [software] licen[cs]e",), ("1", "1 1", "2")),
    ("mpl", "mozilla", ("mozilla public licen[cs]e",), ("1", "1 1", "2")),
    ("epl", "eclipse", ("eclipse public licen[cs]e",), ("1", "2")),
    ("eupl", "european", ("european union public licen[cs]e",), ("1", "1 1", "1 2")),
    ("cddl", "distribution", ("common development and distribution licen[cs]e",), ("1", "1 1")),
    ("cpl", "common", ("common public licen[cs]e",), ("1",)),
    ("artistic", "artistic", ("[perl] artistic licen[cs]e",), ("1", "2")),
    ("bsl", "boost", ("boost software licen[cs]e",), ("1",)),
    ("busl", "business", ("business source licen[cs]e",), ("1", "1 1")),
    ("osl", "open", ("open software licen[cs]e",), ("1", "2", "2 1", "3")),
    ("afl", "academic", ("academic free licen[cs]e",), ("1 2", "2", "2 1", "3")),
    ("zpl", "zope", ("zope public licen[cs]e",), ("1 1", "2", "2 1")),
    ("psf", "python", ("python software foundation licen[cs]e",), ("2",)),
    ("odbl", "database", ("open database licen[cs]e", "open data commons open database licen[cs]e"), ("1",)),
    ("ofl", "font", ("sil open font licen[cs]e", "open font licen[cs]e"), ("1", "1 1")),
    ("ms-pl", "microsoft", ("microsoft public licen[cs]e",), ()),
    ("mit", "license", ("mit [x11] license",), ()),
    ("mit", "licence", ("mit [x11] licence",), ()),
    ("isc", "isc", ("isc licen[cs]e",), ()),
    ("zlib", "zlib", ("zlib [libpng] licen[cs]e",), ()),
    ("unlicense", "unlicense", ("the unlicense",), ()),
    ("wtfpl", "wtfpl", ("wtfpl",), ("1", "2")),
    ("bsd-2", "bsd", ("bsd 2 clause [licen[cs]e]", "2 clause bsd [licen[cs]e]", "simplified bsd licen[cs]e"), ()),
    ("bsd-3", "bsd", ("bsd 3 clause [licen[cs]e]", "3 clause bsd [licen[cs]e]", "new bsd licen[cs]e", "modified bsd licen[cs]e"), ()),
    ("bsd", "bsd", ("bsd licen[cs]e",), ()),
)

#: Identifiers in SPDX tags, in words, where they are not the family's label.
IDENTIFIERS = {"bsd-2": "bsd 2 clause", "bsd-3": "bsd 3 clause", "psf": "(?:psf|python)"}

#: Licences with one name and no versions to tell apart, by keyword and label.
NAMES = (
    ("server side public license", "server", "sspl"),
    ("elastic license", "elastic", "elastic"),
    ("commons clause", "clause", "commons-clause"),
    ("universal permissive license", "permissive", "upl"),
    ("common public attribution license", "attribution", "cpal"),
    ("reciprocal public license", "reciprocal", "rpl"),
    ("latex project public license", "latex", "lppl"),
    ("educational community license", "educational", "ecl"),
    ("eclipse distribution license", "eclipse", "bsd-3"),
    ("netscape public license", "netscape", "npl"),
    ("ibm public license", "ibm", "ipl"),
    ("q public license", "q", "qpl"),
    ("sleepycat license", "sleepycat", "sleepycat"),
    ("blue oak model license", "oak", "blueoak"),
    ("polyform noncommercial license", "polyform", "polyform-noncommercial"),
    ("w3c software [and] [document] [notice] [and] license", "w3c", "w3c"),
    ("ncsa open source license", "ncsa", "ncsa"),
    ("open government licence", "government", "ogl"),
    ("open rail m", "rail", "openrail"),
    ("cecill [free] [software] licen[cs]e", "cecill", "cecill"),
)

#: Sentences that stand in licence texts and file headers, with keyword and label.
GRANTS = (
    ("permission to use copy modify and [or] distribute this software for any purpose with or without fee is hereby granted", "hereby", "isc"),
    ("permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted", "hereby", "postgresql"),
    ("permission to use copy modify [and] distribute [and] [sell] this software and its documentation for any purpose [and] [is] [hereby] [granted] without fee", "documentation", "hpnd"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "hereby", "mit"),
    ("this permission notice shall be included in all copies or substantial portions of the software", "substantial", "mit"),
    ("permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation", "hereby", "bsl-1"),
    ("in no event will the authors be held liable for any damages arising from the use of this software", "liable", "zlib"),
    ("altered source versions must be plainly marked as such and must not be misrepresented as being the original software", "misrepresented", "zlib"),
    ("this is free and unencumbered software released into the public domain", "unencumbered", "unlicense"),
    ("anyone is free to copy modify publish use compile sell or distribute this software", "compile", "unlicense"),
    ("do what the fuck you want to public licen[cs]e", "fuck", "wtfpl"),
    ("names of its contributors may be used to endorse or promote products", "endorse", "bsd-3"),
    ("all advertising materials mentioning features or use of this software must display the following acknowledge?ment", "advertising", "bsd-4"),
    ("the views and conclusions contained in the software and documentation are those of the authors", "conclusions", "bsd-2"),
    ("unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis", "applicable", "apache-2"),
    ("this product includes software developed by the apache software foundation", "apache", "apache-1.1"),
    ("if a copy of the mpl was not distributed with this file you can obtain one at", "mpl", "mpl-2"),
    ("gnu affero general public license as published by the free software foundation [either] version 3", "affero", "agpl-3"),
    ("gnu lesser general public license as published by the free software foundation [either] version 2 1", "lesser", "lgpl-2.1"),
    ("gnu lesser general public license as published by the free software foundation [either] version 3", "lesser", "lgpl-3"),
    ("gnu library general public license as published by the free software foundation [either] version 2", "library", "lgpl-2"),
    ("gnu general public license as published by the free software foundation [either] version 2", "gnu", "gpl-2"),
    ("gnu general public license as published by the free software foundation [either] version 3", "gnu", "gpl-3"),
    ("copying and distribution of this file with or without modification are permitted in any medium without royalty", "royalty", "fsfap"),
    ("this product includes software developed by the openssl project for use in the openssl toolkit", "openssl", "openssl"),
    ("this product includes php software freely available from", "php", "php"),
    ("psf is making python available to licensee on an as is basis", "licensee", "psf-2"),
    ("the intent of this document is to state the conditions under which a package may be copied", "intent", "artistic-1"),
    ("you think this stuff is worth it you can buy me a beer in return", "beer", "beerware"),
    ("the software shall be used for good not evil", "evil", "json"),
    ("has waived all copyright and related or neighbou?ring rights", "waived", "cc0"),
)
#: Names that mean other things too: they count only beside a word for licensing.
AMBIGUOUS = ("apache", "mpl", "epl", "cpl", "zpl", "osl", "afl", "ofl", "cddl", "mit", "isc", "zlib", "bsd")
#: GNU licences by their short names alone; "gplv3" is one word.
GNU = {"agpl": ("3",), "lgpl": ("2", "2 1", "3"), "gpl": ("1", "2", "3")}

#: Creative Commons: short forms and the words of the full names.
COMMONS = {
    "by": "attribution",
    "by sa": "attribution share ?alike",
    "by nd": "attribution no ?deriv(?:ative)?s?",
    "by nc": "attribution non ?commercial",
    "by nc sa": "attribution non ?commercial share ?alike",
    "by nc nd": "attribution non ?commercial no ?deriv(?:ative)?s?",
}
COMMONS_VERSIONS = ("1 0", "2 0", "2 5", "3 0", "4 0")

#: General phrases, with keyword and label.
GENERAL = (
    ("all rights reserved", "rights", "all-rights-reserved"),
    ("public domain", "domain", "public-domain"),
    ("cc0", "cc0", "cc0"),
    ("permission is hereby granted free of charge", "hereby", "permissive-grant"),
    ("redistribution and use in source and binary forms", "redistribution", "permissive-grant"),
    ("(?:licensed|released|distributed|available) under", "under", "licensed-under"),
)

#: Detections before a detection that are looked at for one that contains it.
NEAR = 64

TAG, VERSIONED, GRANT, NAMED, PHRASE = 1.0, 0.95, 0.9, 0.8, 0.4


@dataclass(frozen=True)
class Signature:
    """A word pattern with its keyword, label and confidence."""

    words: str
    keyword: str
    label: str
    confidence: float

    @property
    def pattern(self) -> str:
        """The pattern over numbered words."""
        parts = []
        for word in self.words.replace(" ?", "\0").split(" "):
            optional = word.startswith("[") and word.endswith("]")
            part = f"{word[1:-1] if optional else word}:[0-9]+ ".replace("\0", "(?::[0-9]+ )?")
            parts.append(f"(?:{part})?" if optional else part)
        return r"\b" + "".join(parts)


def _tags(identifier: str, label: str) -> list[Signature]:
    """An identifier right after the SPDX tag, or further on in its expression."""
    return [Signature(f"{before} {identifier}", "spdx", label, TAG) for before in ("spdx license identifier", "(?:or|and)")]


def _beside_licensing(name: str, versions: list[str]) -> list[Signature]:
    """An ambiguous name, with and without a version, before or after a word for licensing."""
    under = "(?:licen[cs]ed|released|distributed|available|published) under [the]"
    found = []
    for v in versions:
        full = f"{name}-{v.replace(' ', '.')}"
        for words in (f"{under} {name} [version] v?{v}", f"licen[cs]e {name} [version] v?{v}", f"{name} [version] v?{v} [0] licen[cs]ed?"):
            found.append(Signature(words, name, full, VERSIONED))
    return [*found, Signature(f"{under} {name}", name, name, NAMED), Signature(f"{name} licen[cs]ed", name, name, NAMED)]


def signatures() -> list[Signature]:
    """All signatures, the most telling first."""
    found = []
    for label in dict.fromkeys(x[0] for x in FAMILIES):
        identifier = IDENTIFIERS.get(label, label.replace("-", " "))
        versions = sorted({v for of, _, _, every in FAMILIES if of == label for v in every}, key=lambda v: (-len(v), v))
        if label in AMBIGUOUS:
            found += _beside_licensing(label, versions)
        for v in versions:
            found += _tags(f"{identifier} {v}", f"{label}-{v.replace(' ', '.')}")
        found += _tags(identifier, label)
    for short in sorted(COMMONS, key=len, reverse=True):
        for v in COMMONS_VERSIONS:
            found += _tags(f"cc {short} {v}", f"cc-{short.replace(' ', '-')}-{v.replace(' ', '.')}")
    found += _tags("cc0", "cc0") + _tags("0bsd", "0bsd")
    for label, versions in GNU.items():
        for v in sorted(versions, key=len, reverse=True):
            found.append(Signature(f"{label}v{v}", f"{label}v{v[0]}", f"{label}-{v.replace(' ', '.')}", VERSIONED))
        found.append(Signature(label, label, label, NAMED))
    found += [Signature(words, keyword, label, GRANT) for words, keyword, label in GRANTS]
    found += [Signature(words, keyword, label, NAMED) for words, keyword, label in NAMES]
    for label, keyword, names, versions in FAMILIES:
        for v in sorted(versions, key=len, reverse=True):
            full = f"{label}-{v.replace(' ', '.')}"
            found += [Signature(f"{name} {link}{v}", keyword, full, VERSIONED) for name in names for link in ("version ", "v ", "")]
            found += [Signature(f"{name} v{v}", keyword, full, VERSIONED) for name in names]
            if label.endswith("pl") and label not in AMBIGUOUS:
                found += [Signature(f"{label} {link}{v}", label, full, VERSIONED) for link in ("version ", "v ", "", "v")]
        found += [Signature(name, keyword, label, NAMED) for name in names]
    for short, name in sorted(COMMONS.items(), key=lambda x: -len(x[0])):
        label = f"cc-{short.replace(' ', '-')}"
        for v in COMMONS_VERSIONS:
            found.append(Signature(f"cc {short} {v}", "cc", f"{label}-{v.replace(' ', '.')}", VERSIONED))
            found.append(Signature(f"creative commons {name} {v}", "creative", f"{label}-{v.replace(' ', '.')}", VERSIONED))
        found.append(Signature(f"cc {short}", "cc", label, NAMED))
        found.append(Signature(f"creative commons {name}", "creative", label, NAMED))
    found.append(Signature("creative commons", "creative", "creative-commons", PHRASE))
    found += [Signature(words, keyword, label, PHRASE) for words, keyword, label in GENERAL]
    return sorted(found, key=lambda x: -x.confidence)


def _detections(numbered: Column, words: Column) -> Column:
    """(first, before, rank, label, confidence) of every match of every signature whose keyword occurs; ``before`` is the last word, negated."""
    table = [{"rank": i, "keyword": s.keyword, "pattern": s.pattern, "label": s.label, "confidence": s.confidence} for i, s in enumerate(signatures())]
    rules = F.from_json(F.lit(json.dumps(table)), "array<struct<rank:int,keyword:string,pattern:string,label:string,confidence:double>>")
    keywords = F.array_intersect(words, F.array(*[F.lit(x) for x in sorted({s.keyword for s in signatures()})]))

    def matches(rule: Column) -> Column:
        def place(match: Column) -> Column:
            first = F.split_part(F.split_part(match, F.lit(" "), F.lit(1)), F.lit(":"), F.lit(2)).cast("long")
            return F.struct(first.alias("first"), (2 - first - F.size(F.split(match, " "))).alias("before"), rule["rank"].alias("rank"), rule["label"].alias("label"), rule["confidence"].alias("confidence"))

        return F.transform(F.regexp_extract_all(numbered, rule["pattern"], F.lit(0)), place)

    return let(keywords, lambda has: F.flatten(F.transform(F.filter(rules, lambda r: F.array_contains(has, r["keyword"])), matches)))


def _outermost(found: Column) -> Column:
    """Detections that no detection of an earlier signature contains.

    In order of their first words, longest first, a detection stands behind all
    that contain it, and these start within the length of the longest signature.
    So it is compared with its ``NEAR`` predecessors only, unless somewhere more
    than these start so close together.
    """
    reach = max(len(s.words.split()) for s in signatures())

    def outside(every: Column, near: Column) -> Column:
        def alone(x: Column, i: Column) -> Column:
            n = F.least(i, near)
            return ~F.exists(F.slice(every, i - n + 1, n), lambda y: (y["rank"] < x["rank"]) & (y["before"] <= x["before"]))

        return F.filter(every, alone)

    def crowded(every: Column) -> Column:
        return F.exists(F.transform(every, lambda x, i: (i >= NEAR) & (x["first"] - F.get(every, i - NEAR)["first"] < reach)), lambda x: F.coalesce(x, F.lit(False)))

    return let(F.array_sort(found), lambda every: let(F.when(crowded(every), F.size(every)).otherwise(NEAR), lambda near: outside(every, near)))


def _spaced(phrase: str) -> str:
    """A phrase as it stands in a text where every word has a space of its own on both sides."""
    return "".join(f" {word} " for word in phrase.split())


def _count_words(spaced: Column) -> Column:
    return F.when(spaced == "", 0).otherwise(F.length(spaced) - F.length(F.replace(spaced, F.lit("  "), F.lit(" "))) + 1).cast("long")


def scan_licenses(documents: DataFrame) -> DataFrame:
    """One row per document with the places of the phrases, the labels found and a score.

    Words are runs of ASCII letters, digits and all non-ASCII characters, with
    A-Z lower-cased. ``n_base``, ``first_word``, ``last_word`` and
    ``base_labels`` come from the phrases alone; ``labels`` adds those of the
    signatures. The score is the confidence of the best detection. Null texts
    count as empty and have no labels and a score of 0; texts of any length are
    read to their end. Repeated rows are scanned alike, other columns are
    ignored, and no documents give no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    joined = F.trim(F.regexp_replace(text, r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", "  "))
    joined = F.translate(joined, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    keywords = sorted({s.keyword for s in signatures()} | {_spaced(p).strip() for p in PHRASES})

    def scan(s: Column) -> Column:
        """``s`` holds the words, each between spaces of its own, or is empty."""

        n = _count_words(s)
        places = [((F.length(s) - F.length(F.replace(s, F.lit(_spaced(p)), F.lit("")))) / len(_spaced(p))).cast("long") for p in PHRASES]
        firsts = [F.when(s.contains(_spaced(p)), _count_words(F.substring_index(s, _spaced(p), 1))) for p in PHRASES]
        lasts = [F.when(s.contains(_spaced(p)), n - len(p.split()) - _count_words(F.substring_index(s, _spaced(p), -1))) for p in PHRASES]
        labels = F.array_compact(F.array(*[F.when(s.contains(_spaced(p)), F.lit(label)) for p, label in PHRASES.items()]))
        words = F.split(F.trim(s), "  ")
        numbered = F.concat(F.array_join(F.transform(words, lambda w, i: F.concat(w, F.lit(":"), i)), " "), F.lit(" "))
        found = let(numbered, lambda x: let(words, lambda w: _outermost(_detections(x, w))))
        return F.struct(
            sum(places).alias("n_base"),
            F.least(*firsts).alias("first_word"),
            F.greatest(*lasts).alias("last_word"),
            labels.alias("base_labels"),
            found.alias("found"),
        )

    spaced = F.when(F.col("joined") == "", "").otherwise(F.concat(F.lit(" "), F.col("joined"), F.lit(" ")))
    rows = documents.select("doc_id", joined.alias("joined"))
    rows = rows.select("doc_id", let(spaced, lambda s: F.struct(_count_words(s).alias("n_words"), F.when(reduce(Column.__or__, [s.contains(f"{k} ") for k in keywords]), scan(s)).alias("r"))).alias("x"))
    base = F.coalesce(F.col("x.r.base_labels"), F.array().cast("array<string>"))
    named = F.coalesce(F.col("x.r.found.label"), F.array().cast("array<string>"))
    return rows.select(
        "doc_id",
        F.col("x.n_words").alias("n_words"),
        F.coalesce(F.col("x.r.n_base"), F.lit(0)).cast("long").alias("n_base"),
        F.col("x.r.first_word").alias("first_word"),
        F.col("x.r.last_word").alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, named)), ",").alias("labels"),
        F.greatest(F.when(F.size(base) > 0, 1.0).otherwise(0.0), F.coalesce(F.array_max(F.col("x.r.found.confidence")), F.lit(0.0))).alias("score"),
    )
