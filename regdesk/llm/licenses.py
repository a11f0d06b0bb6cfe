"""Licence notices in documents, by ordered signature rules.

A text is read as its words in lower case with single spaces between them, so a
signature does not depend on punctuation or line breaks. A rule is tried only on texts
that hold all of its keywords. Where rules match overlapping words, those of higher
rank come first: a match that lies within one of the same or a higher rank is left out,
so "gnu general public license version 3" is not also a mention of the licence in
general. The four names in ``NAMES`` are reported wherever they stand.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regdesk.llm.hashing import PLAIN, utf8

NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# How far a match tells which licence applies: by rank, from texts and identifiers to mere mentions.
STRENGTH = {4: 1.0, 3: 0.9, 2: 0.7, 1: 0.4}

# Sentences of the licences themselves. Label | keywords | signature.
TEXTS = """
mit | hereby granted deal | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software
mit-0 | hereby granted furnished | permission is hereby granted free of charge to any person obtaining a copy of this software .{0,400}? and to permit persons to whom the software is furnished to do so the software is provided
x11 | consortium dealings | name of the x consortium shall not be used in advertising or otherwise to promote the sale use or other dealings
icu | notice appear copies | provided that the above copyright notice s and this permission notice appear in all copies of the software
bsd-2-clause | redistribution binary forms | redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
bsd-3-clause | endorse promote products | neither the names? of .{1,120}? nor the names of its contributors may be used to endorse or promote products derived
bsd-4-clause | advertising mentioning | all advertising materials mentioning features or use of this software must display the following acknowledge?ment
bsd-3-clause-clear | patent granted express | no express or implied licenses to any party s patent rights are granted by this license
0bsd | permission fee purpose | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software
isc | permission fee purpose | permission to use copy modify (?:and or|and) distribute this software for any purpose with or without fee is hereby granted provided that
hpnd | permission fee documentation | permission to use copy modify and distribute this software and its documentation for any purpose (?:and|with or) without fee is hereby granted
apache-2.0 | perpetual irrevocable contributor | each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable
apache-1.1 | apache foundation includes | this product includes software developed by the apache software foundation
apache-1.0 | apache group project | this product includes software developed by the apache group for use in the apache http server project
gpl-2.0 | freedom share designed | the licenses for most software are designed to take away your freedom to share and change it
gpl-3.0 | gnu copyleft kinds | the gnu general public license is a free copyleft license for software and other kinds of works
lgpl-3.0 | lesser incorporates | this version of the gnu lesser general public license incorporates the terms and conditions of version 3
agpl-3.0 | cooperation network community | specifically designed to ensure cooperation with the community in the case of network server software
gfdl | invariant sections cover | with no invariant sections (?:with )?no front cover texts and no back cover texts
mpl-2.0 | mozilla form terms | this source code form is subject to the terms of the mozilla public license v 2 0
mpl-1.1 | mozilla contents file | the contents of this file are subject to the mozilla public license version 1 1
cddl-1.0 | common development file | the contents of this file are subject to the terms of the common development and distribution license
epl-1.0 | eclipse accompanies | made available under the terms of the eclipse public license v1 0 which accompanies this distribution
epl-2.0 | eclipse accompanying terms | this program and the accompanying materials are made available under the terms of the eclipse public license (?:v ?)?2 0
zlib | misrepresented origin claim | the origin of this software must not be misrepresented you must not claim that you wrote the original software
libpng | plainly altered | altered (?:source )?versions must be plainly marked as such and must not be misrepresented as being the original
bsl-1.0 | machine executable object | solely in the form of machine executable object code generated by a source language processor
unlicense | unencumbered public domain | this is free and unencumbered software released into the public domain
cc0-1.0 | affirmer overtly | affirmer hereby overtly fully permanently irrevocably and unconditionally waives
json | good evil shall | the software shall be used for good not evil
beerware | beer worth stuff | if we meet some day and you think this stuff is worth it you can buy me a beer
ofl-1.1 | sil font | this font software is licensed under the sil open font license version 1 1
artistic-2.0 | intends package holder | the copyright holder intends that the package remain available as open source and free software
openssl | openssl toolkit includes | this product includes software developed by the openssl project for use in the openssl toolkit
ssleay | eric young cryptographic | this product includes cryptographic software written by eric young
php-3.01 | php freely available | this product includes php software freely available from
postgresql | written agreement paragraph | without a written agreement is hereby granted provided that the above copyright notice and this paragraph
python-2.0 | psf nonexclusive | psf hereby grants licensee a nonexclusive royalty free world wide license
vim | vim charityware | vim is charityware
ms-pl | contributor grants reproduce | each contributor grants you a non exclusive worldwide royalty free copyright license to reproduce its contribution
busl-1.1 | licensor production | the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use
sspl-1.0 | functionality service third | if you make the functionality of the program or a modified version available to third parties as a service
elastic-2.0 | hosted managed | you may not provide the software to third parties as a hosted or managed service
commons-clause | sell grant | the grant of rights under the license will not include and the license does not grant to you the right to sell the software
curl | daniel stenberg permission | copyright c .{4,60}? daniel stenberg .{0,80}? permission to use copy modify and distribute
"""

# Notices and names as people write them. Rank | label | keywords | signature.
NOTICES = """
3 | mit | mit under | (?:licensed|released|distributed|available|published) under (?:the )?(?:terms of the )?mit licen[cs]e
3 | mit | expat | (?:mit )?expat licen[cs]e
3 | mit | license mit | license mit
3 | mit | licensed mit | (?:is|are) mit licensed
3 | mit-0 | mit attribution | mit no attribution(?: licen[cs]e)?
3 | x11 | x11 | (?:mit )?x11 licen[cs]e
3 | isc | isc under | (?:licensed|released|distributed|available) under (?:the )?isc licen[cs]e
2 | isc | isc license | isc license
2 | isc | isc licence | isc licence
2 | mit | mit licence | mit licence
3 | apache-2.0 | apache licensed | licensed under (?:the )?apache licen[cs]e (?:version |v )?2 0
3 | apache-2.0 | apache | apache (?:software )?(?:public )?licen[cs]e (?:version |v ?)?2(?: 0)?
3 | apache-2.0 | apache2 | (?:license )?apache2(?: 0)?
3 | apache-2.0 | apache | apache 2(?: 0)? licen[cs]e
3 | apache-2.0 | asl | asl 2 0
3 | apache-1.1 | apache | apache (?:software )?licen[cs]e (?:version |v ?)?1 1
3 | apache-1.0 | apache | apache (?:software )?licen[cs]e (?:version |v ?)?1 0
2 | apache | apache licence | apache licence
2 | apache | apache software | apache software licen[cs]e
3 | bsd-2-clause | bsd | (?:2|two) clause bsd(?: licen[cs]e)?
3 | bsd-2-clause | bsd | (?:simplified|freebsd) bsd licen[cs]e
3 | bsd-2-clause | bsd | bsd (?:2|two) clause(?: licen[cs]e)?
3 | bsd-3-clause | bsd | (?:3|three) clause bsd(?: licen[cs]e)?
3 | bsd-3-clause | bsd | (?:new|revised|modified) bsd licen[cs]e
3 | bsd-3-clause | bsd | bsd (?:3|three) clause(?: licen[cs]e)?
3 | bsd-4-clause | bsd | (?:4|four) clause bsd(?: licen[cs]e)?
3 | bsd-4-clause | bsd | (?:original|old) bsd licen[cs]e
2 | bsd | bsd | bsd (?:style )?licen[cs]e
2 | bsd | bsd licensed | (?:is|are) bsd licensed
1 | bsd | bsd | under (?:the )?bsd
3 | mpl-2.0 | mozilla | mozilla public licen[cs]e (?:version |v ?)?2(?: 0)?
3 | mpl-1.1 | mozilla | mozilla public licen[cs]e (?:version |v ?)?1 1
3 | mpl-1.0 | mozilla | mozilla public licen[cs]e (?:version |v ?)?1 0
2 | mpl | mozilla | mozilla public licen[cs]e
2 | mpl-2.0 | mpl | mpl (?:version |v ?)?2(?: 0)?
3 | epl-2.0 | eclipse | eclipse public licen[cs]e (?:version |v ?)?2(?: 0)?
3 | epl-1.0 | eclipse | eclipse public licen[cs]e (?:version |v ?)?1(?: 0)?
2 | epl | eclipse | eclipse public licen[cs]e
3 | edl-1.0 | eclipse | eclipse distribution licen[cs]e(?: (?:version |v ?)?1 0)?
2 | cpl-1.0 | common public | common public licen[cs]e(?: (?:version |v ?)?1 0)?
2 | ipl-1.0 | ibm public | ibm public licen[cs]e
2 | cddl | common development | common development and distribution licen[cs]e
2 | cddl | cddl | cddl(?: licen[cs]e)?
3 | eupl-1.2 | european union | european union public licen[cs]e (?:version |v ?)?1 2
3 | eupl-1.1 | european union | european union public licen[cs]e (?:version |v ?)?1 1
2 | eupl | european union | european union public licen[cs]e
2 | eupl | eupl | eupl(?: v?1 [12])?
3 | artistic-2.0 | artistic | artistic licen[cs]e (?:version |v ?)?2(?: 0)?
3 | artistic-1.0 | artistic | artistic licen[cs]e (?:version |v ?)?1(?: 0)?
2 | artistic | artistic | artistic licen[cs]e
3 | perl | perl same | (?:under )?the same terms as perl(?: itself)?
2 | bsl-1.0 | boost | boost software licen[cs]e(?: (?:version |v ?)?1 0)?
2 | zlib | zlib | zlib(?: libpng)? licen[cs]e
2 | libpng | libpng | libpng licen[cs]e
2 | unlicense | unlicense | (?:the )?unlicense
2 | wtfpl | wtfpl | wtfpl(?: licen[cs]e)?
2 | beerware | beerware | beerware(?: licen[cs]e)?
2 | beerware | beer | beer ware licen[cs]e
2 | ofl-1.1 | font | sil open font licen[cs]e(?: (?:version |v ?)?1 1)?
2 | ofl | font | open font licen[cs]e
2 | ofl-1.1 | ofl | ofl 1 1
2 | python-2.0 | python | python(?: software foundation)? licen[cs]e(?: (?:version |v ?)?2(?: 0)?)?
2 | python-2.0 | psf | psf licen[cs]e
2 | postgresql | postgresql | postgresql licen[cs]e
2 | php | php | php licen[cs]e(?: (?:version |v ?)?3 0?1)?
2 | ruby | ruby | ruby (?:s )?licen[cs]e
2 | vim | vim | vim licen[cs]e
2 | openssl | openssl | openssl licen[cs]e
2 | ncsa | ncsa | (?:university of illinois )?ncsa open source licen[cs]e
2 | ms-pl | microsoft public | microsoft public licen[cs]e
2 | ms-rl | microsoft reciprocal | microsoft reciprocal licen[cs]e
2 | qpl-1.0 | q public | q public licen[cs]e
2 | sleepycat | sleepycat | sleepycat licen[cs]e
2 | afl-3.0 | academic free | academic free licen[cs]e(?: (?:version |v ?)?3 0)?
2 | osl-3.0 | open software | open software licen[cs]e(?: (?:version |v ?)?3 0)?
2 | upl-1.0 | universal permissive | universal permissive licen[cs]e
2 | mulan-psl-2.0 | mulan | mulan (?:permissive software|psl) licen[cs]e(?: (?:version |v ?)?2)?
2 | lppl | latex project | latex project public licen[cs]e
2 | cecill | cecill | cecill(?: [bc])? licen[cs]e
2 | json | json | json licen[cs]e
2 | sspl-1.0 | server side | server side public licen[cs]e
2 | busl-1.1 | business source | business source licen[cs]e(?: 1 1)?
2 | elastic-2.0 | elastic | elastic licen[cs]e(?: 2 0)?
2 | commons-clause | commons clause | commons clause
2 | polyform | polyform | polyform (?:noncommercial|small business|shield|perimeter|strict) licen[cs]e
2 | cc0-1.0 | cc0 | cc0(?: 1 0)?(?: universal)?
2 | cc0-1.0 | zero | (?:creative commons|cc) zero
2 | public-domain | public domain | (?:released|dedicated|placed) (?:in|in to|into|to) the public domain
2 | cc-pdm-1.0 | domain mark | public domain mark
2 | odbl-1.0 | database | open (?:data commons )?(?:open )?database licen[cs]e
2 | odc-by-1.0 | commons attribution | open data commons attribution licen[cs]e
2 | pddl-1.0 | domain dedication | public domain dedication and licen[cs]e
2 | ogl-3.0 | government | open government licen[cs]e(?: (?:version |v ?)?3 0)?
2 | etalab-2.0 | etalab | etalab(?: open licen[cs]e)?(?: 2 0)?
2 | etalab-2.0 | ouverte | licence ouverte(?: 2 0)?
2 | cdla | community data | community data licen[cs]e agreement
2 | openrail | openrail | (?:creativeml |bigscience )?openrail(?: m)?(?: licen[cs]e)?
2 | openrail | rail | (?:creativeml|bigscience) (?:open )?rail(?: m)? licen[cs]e
2 | gfdl | free documentation | gnu free documentation licen[cs]e(?: (?:version |v ?)?1 [123])?
2 | gpl | gpl licensed | (?:is|are) gpl licensed
1 | gpl | gpl | (?:under|the) (?:the )?gpl
1 | lgpl | lgpl | (?:under|the) (?:the )?lgpl
1 | agpl | agpl | (?:under|the) (?:the )?agpl
1 | creative-commons | creative commons | creative commons(?: licen[cs]e)?
1 | proprietary | proprietary confidential | (?:proprietary and confidential|confidential and proprietary)
1 | proprietary | proprietary | proprietary licen[cs]e
1 | all-rights-reserved | rights reserved | all rights reserved
"""

# Names under which packages declare their licence.
IDENTIFIERS = """
0BSD AFL-3.0 AGPL-3.0-only AGPL-3.0-or-later Apache-1.1 Apache-2.0 Artistic-2.0 BSD-2-Clause BSD-3-Clause BSD-4-Clause
BSL-1.0 BUSL-1.1 CC-BY-4.0 CC-BY-SA-4.0 CC-BY-NC-4.0 CC0-1.0 CDDL-1.0 CDDL-1.1 CECILL-2.1 ECL-2.0 EPL-1.0 EPL-2.0
EUPL-1.1 EUPL-1.2 GFDL-1.3-only GPL-2.0-only GPL-2.0-or-later GPL-3.0-only GPL-3.0-or-later HPND ICU ISC LGPL-2.1-only
LGPL-2.1-or-later LGPL-3.0-only LGPL-3.0-or-later LPPL-1.3c MIT MIT-0 MPL-1.1 MPL-2.0 MS-PL MS-RL MulanPSL-2.0 NCSA
ODbL-1.0 OFL-1.1 OpenSSL OSL-3.0 PHP-3.01 PostgreSQL Python-2.0 Ruby SSPL-1.0 Unlicense UPL-1.0 Vim WTFPL X11 Zlib
""".split()

# GNU licences: short name, the word that tells it apart, full name, versions.
GNU = (
    ("gpl", "general", "general", ("1", "2", "3")),
    ("lgpl", "lesser", "lesser general", ("2 1", "3")),
    ("lgpl", "library", "library general", ("2",)),
    ("agpl", "affero", "affero general", ("1", "3")),
)
# Creative Commons licences: short and full names of the conditions, and their versions.
CONDITIONS = {"by": "attribution", "sa": "share ?alike", "nc": "non ?commercial", "nd": "no ?deriv(?:ative)?s?(?: works)?"}
COMMONS, COMMONS_VERSIONS = ("by", "by sa", "by nc", "by nd", "by nc sa", "by nc nd"), ("1 0", "2 0", "2 5", "3 0", "4 0")


class Rule(NamedTuple):
    rank: int
    label: str
    keywords: frozenset[bytes]
    pattern: re.Pattern[bytes]


class Place(NamedTuple):
    start: int
    end: int
    rank: int
    label: str


def _rule(rank: int | str, label: str, keywords: str, signature: str) -> Rule:
    return Rule(int(rank), label, frozenset(keywords.encode().split()), re.compile(f" (?:{signature})(?= )".encode()))


def _listed(table: str, columns: int) -> list[list[str]]:
    return [[part.strip() for part in line.split("|", columns - 1)] for line in table.strip().splitlines()]


@cache
def rules() -> list[Rule]:
    """All rules; of equal matches the earlier rule's counts."""
    out = [_rule(4, *line) for line in _listed(TEXTS, 3)]
    for name in IDENTIFIERS:
        plain = " ".join(re.split("[-.]", name.lower()))
        out.append(_rule(4, re.sub("-(only|or-later)$", "", name.lower()), f"spdx {plain}", f"spdx license identifier {plain}"))
    for short, word, full, versions in GNU:
        for v in versions:
            label = f"{short}-{v.replace(' ', '.') if ' ' in v else v + '.0'}"
            number = rf"(?:version |v ?)?{v}(?: 0)?(?: (?:only|or (?:any )?later))?"
            out += [_rule(3, label, f"public {word}", rf"(?:gnu )?{full} public licen[cs]e(?: {short})? {number}"),
                    _rule(3, label, f"public {word}", rf"version {v}(?: 0)? of the gnu {full} public licen[cs]e"),
                    _rule(3, label, short, rf"(?:gnu )?{short} {number}"),
                    _rule(3, label, f"{short}v{v[0]}", rf"(?:gnu )?{short}v{v}(?: 0)?")]
        out.append(_rule(2, short, f"public {word}", rf"gnu {full} public licen[cs]e"))
    for parts in COMMONS:
        names, plain = " ".join(CONDITIONS[p] for p in parts.split()), f"cc-{parts.replace(' ', '-')}"
        for v in COMMONS_VERSIONS:
            label = f"{plain}-{v.replace(' ', '.')}"
            out += [_rule(3, label, "cc by", f"cc {parts} {v}"),
                    _rule(3, label, "creativecommons", rf"creativecommons org licenses {parts} {v}"),
                    _rule(3, label, "attribution", rf"(?:creative commons )?{names} {v}(?: (?:international|unported|generic))?")]
        out += [_rule(2, plain, "cc by", f"cc {parts}"), _rule(2, plain, "attribution commons", f"creative commons {names}")]
    return out + [_rule(rank, label, keywords, signature) for rank, label, keywords, signature in _listed(NOTICES, 4)]


def _outermost(places: list[Place]) -> list[Place]:
    """``places`` without those that lie within another of the same or a higher rank."""
    kept: list[Place] = []
    starts, reach = [], []  # of the kept ones: starts in order, and the farthest end up to each
    for rank in sorted({p.rank for p in places}, reverse=True):
        end = -1
        for place in sorted((p for p in places if p.rank == rank), key=lambda p: (p.start, -p.end)):
            above = bisect_right(starts, place.start)
            if place.end > end and not (above and reach[above - 1] >= place.end):
                kept.append(place)
                end = place.end
        kept.sort()
        starts, reach = [p.start for p in kept], []
        for place in kept:
            reach.append(max(place.end, reach[-1] if reach else -1))
    return kept


def _scan(text: str | None) -> tuple[int, list[dict]]:
    """Number of words, and the licences named in a text."""
    words = utf8(text).translate(PLAIN).split()
    held, line = _keywords().intersection(words), b""
    places, named = [], []
    if held:
        line = b" %b " % b" ".join(words)
        places = [Place(m.start(), m.end(), rule.rank, rule.label)
                  for rule in rules() if rule.keywords <= held for m in rule.pattern.finditer(line)]
        named = [Place(m.start(), m.end(), 2, NAMES[m[1].decode()]) for m in _names().finditer(line)]
    found, word, at = [], 0, 0
    for place, base in sorted([(p, False) for p in _outermost(places)] + [(p, True) for p in named]):
        word, at = word + line.count(b" ", at, place.start), place.start
        found.append({"label": place.label, "word": word, "words": line.count(b" ", place.start, place.end),
                      "strength": STRENGTH[place.rank], "named": base})
    return len(words), found


@cache
def _keywords() -> frozenset[bytes]:
    return frozenset().union(*(rule.keywords for rule in rules()), *(name.encode().split() for name in NAMES))


@cache
def _names() -> re.Pattern[bytes]:
    return re.compile(f" ({'|'.join(NAMES)})(?= )".encode())


SCANNED = ("doc_id long, n_words long, licenses array<struct<label string, word long, words long, strength double, "
           "named boolean>>")


def find_licenses(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, licenses) for every row of ``docs``.

    Each licence found has its label, first word (from 0), number of words, strength (0
    to 1: how far the match tells which licence applies), and whether it is one of
    ``NAMES``. Null and empty texts have no words and no licences. Rows are judged one
    by one, so repeated ones come back alike.
    """
    kind = pa.list_(pa.struct({"label": pa.string(), "word": pa.int64(), "words": pa.int64(), "strength": pa.float64(),
                               "named": pa.bool_()}))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_scan(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([n for n, _ in found], pa.int64()), pa.array([f for _, f in found], kind)],
                ["doc_id", "n_words", "licenses"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, SCANNED)


def license_report(docs: DataFrame) -> DataFrame:
    """One row per document: how often the licences of ``NAMES`` are named and where first and last, their labels,
    all labels, and the greatest strength (0 without any)."""
    def labels(places: Column | str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    named = F.filter("licenses", lambda p: p["named"])
    start = F.transform(named, lambda p: p["word"])
    return find_licenses(docs).select(
        "doc_id", "n_words", F.size(named).cast("long").alias("n_base"), F.array_min(start).alias("first_word"),
        F.array_max(start).alias("last_word"), labels(named).alias("base_labels"), labels("licenses").alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda p: p["strength"])), F.lit(0.0)).alias("score"))
