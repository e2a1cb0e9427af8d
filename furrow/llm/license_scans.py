"""Licence statements in texts, found by ordered signature rules.

Each rule is a regular expression over a text's normal form: its words in lower
case with single spaces.  A rule runs only on texts that hold all its keywords.
Where detections overlap, one that lies inside another of the same or a higher
priority is dropped, so that the fullest statement speaks for the place.  Rules
marked as counted report every place, whatever covers it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.decontamination import words_of
from furrow.sources.tables import read_table

GRANT, TAG, MENTION, PHRASE = 4, 3, 2, 1  # priorities, highest first
FOUND = "array<struct<label:string,begin:long,end:long,score:double,counted:boolean>>"
VERSION = r"(?: licen[cs]e)?(?: version| ver| v)? v?(?P<major>\d)(?: (?P<minor>\d))?(?: or later)?"

# Label, keywords, and how the licence is named.  "+" after the label: a version may follow the name.
LICENSES = [
    ("apache+", "apache", r"(?:the )?apache(?: software)?(?: licen[cs]e)?"),
    ("mit", "mit", r"(?:the )?mit(?: x11)? licen[cs]e"),
    ("mit", "expat", r"(?:the )?expat licen[cs]e"),
    ("x11", "x11", r"(?:the )?x11 licen[cs]e"),
    ("bsd-2-clause", "bsd", r"(?:the )?(?:simplified bsd(?: licen[cs]e)?|(?:2|two) clause bsd(?: licen[cs]e)?|bsd 2 clause(?: licen[cs]e)?)"),
    ("bsd-3-clause", "bsd", r"(?:the )?(?:(?:new|modified|revised) bsd(?: licen[cs]e)?|(?:3|three) clause bsd(?: licen[cs]e)?|bsd 3 clause(?: licen[cs]e)?)"),
    ("bsd-4-clause", "bsd", r"(?:the )?(?:original bsd licen[cs]e|(?:4|four) clause bsd(?: licen[cs]e)?|bsd 4 clause(?: licen[cs]e)?)"),
    ("0bsd", "bsd", r"(?:the )?(?:zero clause bsd|bsd zero clause|0 clause bsd)(?: licen[cs]e)?"),
    ("bsd", "bsd", r"(?:the |a )?bsd(?: style)? licen[cs]e"),
    ("isc", "isc", r"(?:the )?isc licen[cs]e"),
    ("zlib", "zlib", r"(?:the )?zlib(?: libpng)? licen[cs]e"),
    ("libpng", "libpng", r"(?:the )?libpng licen[cs]e"),
    ("boost+", "boost", r"(?:the )?boost software licen[cs]e"),
    ("gpl+", "gpl", r"(?:the )?(?:gnu )?gpl"),
    ("gpl+", "general public", r"(?:the )?gnu general public licen[cs]e"),
    ("lgpl+", "lgpl", r"(?:the )?(?:gnu )?lgpl"),
    ("lgpl+", "lesser public", r"(?:the )?(?:gnu )?(?:lesser|library) general public licen[cs]e"),
    ("lgpl+", "library public", r"(?:the )?gnu library general public licen[cs]e"),
    ("agpl+", "agpl", r"(?:the )?(?:gnu )?agpl"),
    ("agpl+", "affero", r"(?:the )?(?:gnu )?affero general public licen[cs]e"),
    ("gfdl+", "gfdl", r"(?:the )?(?:gnu )?gfdl"),
    ("gfdl+", "documentation free", r"(?:the )?gnu free documentation licen[cs]e"),
    ("mpl+", "mpl", r"(?:the )?mpl"),
    ("mpl+", "mozilla", r"(?:the )?mozilla public licen[cs]e"),
    ("epl+", "epl", r"(?:the )?epl"),
    ("epl+", "eclipse", r"(?:the )?eclipse public licen[cs]e"),
    ("edl+", "eclipse distribution", r"(?:the )?eclipse distribution licen[cs]e"),
    ("cpl+", "common public", r"(?:the )?common public licen[cs]e"),
    ("cddl+", "cddl", r"(?:the )?cddl"),
    ("cddl+", "common distribution", r"(?:the )?common development and distribution licen[cs]e"),
    ("eupl+", "eupl", r"(?:the )?eupl"),
    ("eupl+", "union european", r"(?:the )?european union public licen[cs]e"),
    ("artistic+", "artistic", r"(?:the )?(?:clarified )?artistic licen[cs]e"),
    ("perl", "perl", r"the same terms as perl(?: itself)?"),
    ("python+", "python", r"(?:the )?(?:python software foundation|psf|python) licen[cs]e"),
    ("ruby", "ruby", r"(?:the )?ruby licen[cs]e"),
    ("php+", "php", r"(?:the )?php licen[cs]e"),
    ("openssl", "openssl", r"(?:the )?openssl licen[cs]e"),
    ("openldap+", "openldap", r"(?:the )?openldap public licen[cs]e"),
    ("postgresql", "postgresql", r"(?:the )?postgresql licen[cs]e"),
    ("unicode", "unicode", r"(?:the )?unicode licen[cs]e(?: agreement)?"),
    ("w3c", "w3c", r"(?:the )?w3c software(?: notice and)? licen[cs]e"),
    ("ncsa", "ncsa", r"(?:the )?(?:university of illinois )?ncsa(?: open source)? licen[cs]e"),
    ("ms-pl", "microsoft public", r"(?:the )?microsoft public licen[cs]e"),
    ("ms-rl", "microsoft reciprocal", r"(?:the )?microsoft reciprocal licen[cs]e"),
    ("apple-public+", "apple", r"(?:the )?apple public source licen[cs]e"),
    ("ibm-public+", "ibm", r"(?:the )?ibm public licen[cs]e"),
    ("open-software+", "open software", r"(?:the )?open software licen[cs]e"),
    ("academic-free+", "academic", r"(?:the )?academic free licen[cs]e"),
    ("open-font+", "ofl", r"(?:the )?(?:sil )?ofl"),
    ("open-font+", "font open", r"(?:the )?(?:sil )?open font licen[cs]e"),
    ("odbl+", "odbl", r"(?:the )?odbl"),
    ("odbl+", "open database", r"(?:the )?open (?:data commons open )?database licen[cs]e"),
    ("odc-by+", "odc", r"(?:the )?odc by"),
    ("odc-by+", "commons attribution data", r"(?:the )?open data commons attribution licen[cs]e"),
    ("pddl+", "pddl", r"(?:the )?pddl"),
    ("open-government+", "government", r"(?:the )?open government licen[cs]e"),
    ("etalab+", "etalab", r"(?:la )?licence ouverte(?: open licence)?(?: etalab)?"),
    ("wtfpl", "wtfpl", r"(?:the )?wtfpl"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("vim", "vim", r"(?:the )?vim licen[cs]e"),
    ("beerware", "beerware", r"(?:the )?beerware licen[cs]e"),
    ("json", "json", r"(?:the )?json licen[cs]e"),
    ("sspl+", "sspl", r"(?:the )?sspl"),
    ("sspl+", "server side", r"(?:the )?server side public licen[cs]e"),
    ("business-source+", "business source", r"(?:the )?business source licen[cs]e"),
    ("elastic+", "elastic", r"(?:the )?elastic licen[cs]e"),
    ("openrail", "openrail", r"(?:the )?(?:creativeml |bigscience )?open ?rail(?: m)?(?: licen[cs]e)?"),
    ("llama+", "llama community", r"(?:the )?llama \d* ?community licen[cs]e(?: agreement)?"),
    ("cc0+", "cc0", r"(?:the )?(?:creative commons )?cc0(?: universal)?"),
    ("cc-by-nc-nd+", "cc nc nd", r"(?:a |the )?(?:creative commons )?cc by nc nd"),
    ("cc-by-nc-sa+", "cc nc sa", r"(?:a |the )?(?:creative commons )?cc by nc sa"),
    ("cc-by-nc+", "cc nc", r"(?:a |the )?(?:creative commons )?cc by nc"),
    ("cc-by-nd+", "cc nd", r"(?:a |the )?(?:creative commons )?cc by nd"),
    ("cc-by-sa+", "cc sa", r"(?:a |the )?(?:creative commons )?cc by sa"),
    ("cc-by+", "cc by", r"(?:a |the )?(?:creative commons )?cc by"),
    ("cc-by-nc-nd+", "creative noncommercial", r"(?:a |the )?creative commons attribution non ?commercial no ?deriv(?:ative)?s?"),
    ("cc-by-nc-sa+", "creative noncommercial", r"(?:a |the )?creative commons attribution noncommercial share ?alike"),
    ("cc-by-nc+", "creative noncommercial", r"(?:a |the )?creative commons attribution noncommercial"),
    ("cc-by-nc+", "creative non commercial", r"(?:a |the )?creative commons attribution non commercial"),
    ("cc-by-nd+", "creative attribution", r"(?:a |the )?creative commons attribution no ?deriv(?:ative)?s?(?: works)?"),
    ("cc-by-sa+", "creative attribution", r"(?:a |the )?creative commons attribution share ?alike"),
    ("cc-by+", "creative attribution", r"(?:a |the )?creative commons attribution"),
]

# How a text grants a licence, before its name.
GRANTS = [
    r"(?:is |are |be )?(?:dual |re)?licen[cs]ed(?: to you)?(?: only)? (?:under|with|by|as)(?: the (?:terms|conditions)(?: and conditions)? of)?",
    r"(?:is |are |be )?(?:released|distributed|published|provided|shared|issued|covered|(?:made )?available)(?: free of charge)? (?:under|by)(?: the (?:terms|conditions)(?: and conditions)? of)?",
    r"(?:redistribute|modify|use|copy) (?:it|this \w+)(?: and or modify it)? under the terms of",
    r"(?:governed by|subject to)(?: the (?:terms|conditions)(?: and conditions)? of)?",
    r"(?:lizenziert|veröffentlicht|lizensiert) unter(?: der)?",
    r"(?:sous(?: la)?|selon la) licence",
    r"(?:bajo(?: la)?|con) licencia",
]

# Label, priority, score, keywords, pattern.
SENTENCES = [
    ("apache-2.0", TAG, 1.0, "apache licenses", r"apache org licenses license 2 0"),
    ("gpl", TAG, 0.9, "gnu licenses", r"gnu org (?:copyleft|licenses) gpl(?: html)?"),
    ("lgpl", TAG, 0.9, "gnu licenses lgpl", r"gnu org (?:copyleft|licenses) lgpl(?: html)?"),
    ("mit", TAG, 0.9, "opensource mit", r"opensource org licen[cs]es? mit"),
    ("cc", TAG, 0.9, "creativecommons", r"creativecommons org licenses [a-z]+(?: (?:nc|nd|sa))* \d \d"),
    ("cc0-1.0", TAG, 1.0, "creativecommons publicdomain", r"creativecommons org publicdomain zero 1 0"),
    ("mit", GRANT, 1.0, "hereby permission charge", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", GRANT, 0.9, "permission fee hereby", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", GRANT, 0.9, "redistribution binary", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", GRANT, 0.9, "endorse", r"neither the name of .{1,200}? may be used to endorse or promote products"),
    ("gpl", GRANT, 0.9, "copyleft", r"everyone is permitted to copy and distribute verbatim copies of this license document"),
    ("zlib", GRANT, 0.9, "misrepresented", r"the origin of this software must not be misrepresented"),
    ("unlicense", GRANT, 1.0, "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("public-domain", TAG, 0.8, "public domain", r"(?:released|placed|dedicated|is) (?:in|into|to) the public domain"),
    ("public-domain", MENTION, 0.4, "public domain", r"public domain"),
    ("warranty-disclaimer", MENTION, 0.6, "warranty", r"(?:provided )?as is without warranty of any kind"),
    ("proprietary", TAG, 0.8, "proprietary confidential", r"proprietary and confidential"),
    ("proprietary", TAG, 0.8, "reproduction", r"(?:unauthori[sz]ed|any) (?:copying|reproduction|distribution) .{0,80}?(?:strictly )?(?:prohibited|forbidden)"),
    ("proprietary", TAG, 0.8, "reproduced", r"may not be reproduced .{0,120}?without (?:the )?(?:prior |express )*(?:written )?permission"),
    ("reserved", MENTION, 0.6, "alle vorbehalten", r"alle rechte vorbehalten"),
    ("reserved", MENTION, 0.6, "tous réservés", r"tous droits réservés"),
    ("reserved", MENTION, 0.6, "todos reservados", r"todos los derechos reservados"),
    ("copyright", PHRASE, 0.3, "copyright", r"copyright(?: c)?(?: \d{4})+"),
]

# Phrases whose every place is counted.
COUNTED = [
    ("cc-by", 0.6, "cc by", r"cc by"),
    ("gpl", 0.7, "general public license", r"general public license"),
    ("reserved", 0.5, "all rights reserved", r"all rights reserved"),
]


@dataclass(frozen=True)
class Rule:
    label: str
    priority: int
    score: float
    keywords: frozenset[bytes]
    pattern: re.Pattern[bytes]
    counted: bool = False


def rule(label: str, priority: int, score: float, keywords: str, pattern: str, counted: bool = False) -> Rule:
    """A rule whose pattern matches whole words; each word of a normal form has a space before it, and one ends it."""
    return Rule(label, priority, score, frozenset(keywords.encode().split()), re.compile(f" (?:{pattern})(?= )".encode()), counted)


def signature_rules() -> list[Rule]:
    """All rules in order: of each licence its tag, its grant and its bare name, then typical sentences and counted phrases."""
    rules, grants = [], "|".join(GRANTS)
    for label, keywords, name in LICENSES:
        name = f"(?:{name})" + (f"(?:{VERSION})?" if label.endswith("+") else "")
        label = label.rstrip("+")
        rules.append(rule(label, TAG, 1.0, f"spdx {keywords}", f"spdx license identifier {name}"))
        rules.append(rule(label, GRANT, 0.95, keywords, f"(?:{grants}) {name}(?: licen[cs]e)?"))
        rules.append(rule(label, MENTION, 0.6, keywords, name))
    return rules + [rule(*sentence) for sentence in SENTENCES] + [rule(a, PHRASE, b, c, d, True) for a, b, c, d in COUNTED]


class Scanner:
    """Runs rules over texts, each only where its keywords are."""

    def __init__(self, rules: Iterable[Rule]):
        self.by_keyword: dict[bytes, list[tuple[int, Rule]]] = defaultdict(list)
        for i, each in enumerate(rules):
            self.by_keyword[max(each.keywords, key=len)].append((i, each))

    def scan(self, text: str | None) -> tuple[int, list[tuple]]:
        """The number of words, and ``(label, begin, end, score, counted)`` of what is found, by place."""
        words = words_of(text)
        known = set(words)
        rules = [r for key in self.by_keyword.keys() & known for r in self.by_keyword[key] if r[1].keywords <= known]
        if not rules:
            return len(words), []
        normal = b" " + b" ".join(words) + b" "
        found = []
        for order, each in sorted(rules, key=lambda r: r[0]):
            begin, seen = 0, 0
            for match in each.pattern.finditer(normal):
                begin += normal.count(b" ", seen, match.start())
                seen = match.start()
                version = match.groupdict()
                label = each.label
                if version.get("major"):
                    label += f"-{version['major'].decode()}.{(version['minor'] or b'0').decode()}"
                found.append((begin, begin + match[0].count(b" "), order, label, each))
        return len(words), [(label, begin, end, each.score, each.counted) for begin, end, _, label, each in uncovered(found)]


def uncovered(found: list[tuple]) -> list[tuple]:
    """The detections that lie in no other of their priority or a higher one; counted ones always stay."""
    reach: dict[int, int] = {}  # the furthest end so far, by priority
    kept = []
    for detection in sorted(found, key=lambda d: (d[0], -d[1], -d[4].priority, d[2])):
        end, each = detection[1], detection[4]
        covered = any(upto >= end for priority, upto in reach.items() if priority >= each.priority)
        if each.counted or not covered:
            kept.append(detection)
        if not each.counted:
            reach[each.priority] = max(end, reach.get(each.priority, 0))
    return kept


def licenses(text: Column) -> Column:
    """``n_words`` of each text, and ``found``: label, words from ``begin`` up to ``end``, score and whether it is counted.

    Words are runs of ASCII letters and digits and of all characters beyond
    ASCII, from 0.  Empty and NULL texts have none.
    """

    @F.arrow_udf(f"n_words long, found {FOUND}")
    def scan(texts: pa.Array) -> pa.Array:
        scanner = shared_scanner()
        results = [scanner.scan(text.as_py()) for text in texts]
        fields = [("label", pa.string()), ("begin", pa.int64()), ("end", pa.int64()), ("score", pa.float64()), ("counted", pa.bool_())]
        found = [[dict(zip([name for name, _ in fields], row)) for row in rows] for _, rows in results]
        return pa.StructArray.from_arrays(
            [pa.array([n for n, _ in results], pa.int64()), pa.array(found, pa.list_(pa.struct(fields)))], ["n_words", "found"]
        )

    return scan.asNondeterministic()(text)


@cache
def shared_scanner() -> Scanner:
    """The scanner of this process; its patterns are compiled once."""
    return Scanner(signature_rules())


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licence statements of every document: counted places, labels, and how sure the surest statement is."""
    docs = read_table(spark, root, "documents").select("doc_id", licenses(F.col("text")).alias("scan")).select("doc_id", "scan.*")
    places = docs.withColumn("places", F.filter("found", lambda one: one["counted"]))
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(found["label"])), ",")
    return places.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.begin").alias("first_word"),
        F.array_max("places.begin").alias("last_word"),
        labels(F.col("places")).alias("base_labels"),
        labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max("found.score"), F.lit(0.0)).alias("score"),
    )
