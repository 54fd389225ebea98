"""Licences named or quoted in documents, recognised sentence by sentence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LICENCE = r"(?: licen[cs]e)?"
_LATER = r"(?: only| or (?:at your option )?(?:any )?later(?: version)?)?"


def _versioned(name: str, number: str) -> str:
    """A licence's name with its version, and the word licence before or after it."""
    return rf"(?:{name}){_LICENCE}(?: version| ?v)? ?{number}{_LICENCE}"


def _creative_commons(short: str, long: str) -> str:
    return rf"(?:cc {short}|creative commons {long})(?: \d(?:\.\d)?)?(?: international| unported| generic)?(?: public)?{_LICENCE}"


#: Names of licences as patterns for normalised text (lower case, no punctuation but dots inside numbers, single spaces).
NAMES = {
    "Apache-2.0": _versioned("apache(?: software)?", r"2(?:\.0)?"),
    "MIT": rf"(?:mit|expat|mit x11){_LICENCE}",
    "BSD-2-Clause": rf"(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd){_LICENCE}",
    "BSD-3-Clause": rf"(?:bsd 3 clause|3 clause bsd|(?:new|revised|modified) bsd){_LICENCE}",
    "BSD": rf"bsd(?: style)?{_LICENCE}",
    "0BSD": rf"(?:0bsd|zero clause bsd|bsd zero clause){_LICENCE}",
    "ISC": rf"isc{_LICENCE}",
    "Zlib": rf"(?:zlib|zlib libpng){_LICENCE}",
    "GPL-2.0": _versioned(r"(?:gnu )?(?:gpl|general public)", r"2(?:\.0)?") + _LATER,
    "GPL-3.0": _versioned(r"(?:gnu )?(?:gpl|general public)", r"3(?:\.0)?") + _LATER,
    "GPL": rf"(?:gnu )?(?:gpl|general public licen[cs]e){_LICENCE}",
    "LGPL-2.1": _versioned(r"(?:gnu )?(?:lgpl|lesser general public)", r"2\.1") + _LATER,
    "LGPL-3.0": _versioned(r"(?:gnu )?(?:lgpl|lesser general public)", r"3(?:\.0)?") + _LATER,
    "LGPL": rf"(?:gnu )?(?:lgpl|lesser general public licen[cs]e){_LICENCE}",
    "AGPL-3.0": _versioned(r"(?:gnu )?(?:agpl|affero general public)", r"3(?:\.0)?") + _LATER,
    "AGPL": rf"(?:gnu )?(?:agpl|affero general public licen[cs]e){_LICENCE}",
    "GFDL": rf"(?:gnu )?(?:gfdl|free documentation licen[cs]e)(?:(?: version| v)? ?1\.[1-3])?{_LATER}",
    "MPL-1.1": _versioned("mpl|mozilla public", r"1\.1"),
    "MPL-2.0": _versioned("mpl|mozilla public", r"2(?:\.0)?"),
    "EPL-1.0": _versioned("epl|eclipse public", r"1(?:\.0)?"),
    "EPL-2.0": _versioned("epl|eclipse public", r"2(?:\.0)?"),
    "EUPL-1.2": _versioned("eupl|european union public", r"1\.2"),
    "CDDL-1.0": _versioned("cddl|common development and distribution", r"1(?:\.0)?"),
    "BSL-1.0": _versioned("boost software|bsl", r"1(?:\.0)?"),
    "Artistic-2.0": _versioned("artistic", r"2(?:\.0)?"),
    "OFL-1.1": _versioned("ofl|(?:sil )?open font", r"1\.1"),
    "Unlicense": r"unlicense",
    "CC0-1.0": rf"(?:cc0|creative commons (?:cc0|zero))(?: (?:version |v)?1(?:\.0)?)?(?: universal)?(?: public domain dedication)?{_LICENCE}",
    "CC-BY": _creative_commons("by", "attribution"),
    "CC-BY-SA": _creative_commons("by sa", "attribution share ?alike"),
    "CC-BY-ND": _creative_commons("by nd", "attribution no ?deriv(?:ative)?s"),
    "CC-BY-NC": _creative_commons("by nc", "attribution non ?commercial"),
    "CC-BY-NC-SA": _creative_commons("by nc sa", "attribution non ?commercial share ?alike"),
    "CC-BY-NC-ND": _creative_commons("by nc nd", "attribution non ?commercial no ?deriv(?:ative)?s"),
}
#: Families that are left out where one of their versions is found too.
FAMILIES = ["BSD", "GPL", "LGPL", "AGPL"]

#: What stands before the names in a sentence that names licences: who is licensed how, or a label.
BEFORE_NAMES = (
    r"^(?:(?:(?:this|the|all|our|these) .{1,80} (?:is|are) )?(?:also |dual |made |hereby )*(?:licen[cs]ed|released|distributed|available|published)"
    r"(?: to you)? under (?:both |either )?(?:the |an? )?(?:terms (?:and conditions )?of )?|(?:spdx )?licen[cs]e(?: identifier)? (?:is )?|(?:this|the) .{1,60} is )?(?:the |an? )?"
)
#: What may stand behind them: a date, where to read more, or the word licensed.
AFTER_NAMES = r"(?: (?:\d{1,2} )?(?:january|february|march|april|may|june|july|august|september|october|november|december) \d{4})?(?: (?:see|which|https?) .{1,200}| licen[cs]ed)?$"
BETWEEN_NAMES = r" (?:and|or) (?!distribution|(?:at your option )?(?:any )?later)(?:the )?(?:terms of the )?"
#: Longest sentence that is read as a list of names, in characters.
NAMES_LENGTH = 400

#: Known licence sentences: identifier, and a pattern for the whole normalised sentence.
SENTENCES = {
    "all-rights": r"all rights reserved",
    "copyright": r"(portions )?copyright( c)?( \d{4})*( .{1,80})?( all rights reserved)?",
    "apache-2-full": r"licensed under the apache license version 2.0 the license",
    "apache-2-comply": r"you may not use this file except in compliance with the license",
    "apache-2-copy": r"you may obtain a copy of the license at( .{1,80})?",
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy of this software .{1,600}",
    "mit-notice": r"the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "boost-grant": r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation .{1,600}",
    "isc-grant": r"permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted provided that .{1,160}",
    "0bsd-grant": r"permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted",
    "as-is": r"(the|this) software is provided (by .{1,120} )?as is( .{1,600})?",
    "bsd-grant": r"redistribution and use in source and binary forms with or without modification are permitted provided that .{1,120}",
    "bsd-source": r"(1 )?redistributions of source code must retain the above copyright notice .{1,160}",
    "bsd-binary": r"(2 )?redistributions in binary form must reproduce the above copyright notice .{1,240}",
    "bsd-endorse": r"(3 )?neither the name of .{1,160} may be used to endorse or promote products .{1,160}",
    "zlib-grant": r"permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely .{1,80}",
    "zlib-origin": r"(1 )?the origin of this software must not be misrepresented",
    "zlib-altered": r"(2 )?altered source versions must be plainly marked as such and must not be misrepresented as being the original software",
    "public-domain": r"this is free and unencumbered software released into the public domain",
    "cc0-waiver": r"to the extent possible under law .{1,160} waived all copyright and related or neighboring rights to .{1,160}",
    "gfdl-terms": r"permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license .{1,160}",
    "gnu-warranty": r"this .{1,60} is distributed in the hope that it will be useful but without any warranty( .{1,240})?",
    "gnu-copy": r"you should have received a copy of the gnu .{1,240}",
    "mpl-2-terms": r"this source code form is subject to the terms of the mozilla public license v(ersion)?( ?2.0)?",
}
#: The GNU licences share one notice, whose version stands in its first sentence or in the next one.
GNU = {"GPL": ("general", ["2", "3"]), "LGPL": ("(lesser|library) general", ["2", "2.1", "3"]), "AGPL": ("affero general", ["3"])}


def _gnu_sentences(family: str, words: str, versions: list[str]) -> dict[str, str]:
    terms = rf"(this .{{1,60}} is free software )?you can redistribute it and or modify it under the terms of the gnu {words} public license"
    inline = {f"{family.lower()}-{v}-terms": rf"{terms} (version |v){v}(.0)?( .{{1,160}})?" for v in versions}
    return inline | {f"{family.lower()}-terms": rf"{terms}( as published by the free software foundation( inc)?)?"}


for _family, _notice in GNU.items():
    SENTENCES |= _gnu_sentences(_family, *_notice)
SENTENCES |= {f"version-{v}": rf"(either )?version {v}(.0)?( of the license)?( or .{{1,120}})?" for v in ("2", "2.1", "3")}

#: Licence rules in order of precedence: licence, and the sentences that must follow one another.
RULES = [
    ("Apache-2.0", ["apache-2-full", "apache-2-comply", "apache-2-copy"]),
    ("MIT", ["mit-grant", "mit-notice", "as-is"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse", "as-is"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "as-is"]),
    ("Zlib", ["zlib-grant", "zlib-origin", "zlib-altered"]),
    ("BSL-1.0", ["boost-grant"]),
    ("ISC", ["isc-grant"]),
    ("0BSD", ["0bsd-grant"]),
    ("Unlicense", ["public-domain"]),
    ("CC0-1.0", ["cc0-waiver"]),
    ("GFDL", ["gfdl-terms"]),
    ("MPL-2.0", ["mpl-2-terms"]),
    *((f"{family}-{float(v)}", [f"{family.lower()}-{v}-terms"]) for family, (_, versions) in GNU.items() for v in versions),
    *((f"{family}-{float(v)}", [f"{family.lower()}-terms", f"version-{v}"]) for family, (_, versions) in GNU.items() for v in versions),
    *((family, [f"{family.lower()}-terms"]) for family in GNU),
    *((licence, [f"named {licence}"]) for licence in NAMES),
    ("all rights reserved", ["all-rights"]),
    ("unknown", ["mit-grant"]),
    ("unknown", ["bsd-grant"]),
    ("unknown", ["zlib-grant"]),
    ("unknown", ["apache-2-full"]),
]

#: Every known sentence has one of these words, so no other sentence needs to be compared.
CUES = (
    r"(?i)licen[cs]e|copyright|reserved|permission|software|redistribut|endorse|warranty|version (?:2|3)|(?:released|distributed|available|published)\s+under"
)
#: A sentence ends at a mark that doesn't label a licence, an empty line (also one with comment signs), before the version in
#: a GNU notice, or at a line that opens a known sentence, unless the line before denies it.
SENTENCE_END = (
    r"(?<=[.!?;:])(?!(?<=(?i:licen[cs]e|identifier):)[ \t])\s+(?=\S)|\n[\s*#/]*\n|(?<=Foundation,)[\s*#/]+(?=\S)|"
    r"\n(?<!\b(?i:not|never|nor|longer)[ \t\r]{0,3}\n)(?=[^\p{L}\p{N}\n]*(?i:all rights reserved|copyright (?:\(c\)|©|\d)|permission (?:is (?:hereby )?granted|to use)|redistributions? |"
    r"neither the name|(?:the|this) software is provided|(?:licensed|released|distributed|available) under |this (?:\S+\s+){0,6}(?:is|are)\s+(?:made\s+)?(?:licensed|released|distributed|available|free)\s|"
    r"this source code form|to the extent possible under|spdx-license-identifier))"
)
#: Where a line may start a sentence, if it isn't the wrapped rest of a known one; a licence identifier ends with its line.
LINE_START = r"\n(?=[A-Z0-9*(])|\n(?<=(?i:license-identifier:)[^\n]{1,120}\n)"



def scan_licences(docs: DataFrame) -> DataFrame:
    """``(doc_id, licences, sentences)`` for each row.

    ``sentences`` are the identifiers of the known licence sentences in the order of the text.
    Rules are tried in order; one that matches consecutive identifiers uses them up and adds its
    licence to ``licences`` once, so a full licence text wins over the single sentences in it.
    A sentence may also name licences, one or several; it counts if all it names are known, so that
    denials and other remarks about a licence don't.
    ``unknown`` marks a text that grants rights in a known sentence, but fits no whole rule.

    A null or empty text has neither; repeated rows each get their own; other columns are ignored.
    """
    sentences = F.filter(F.split(F.coalesce("text", F.lit("")), SENTENCE_END), lambda s: s.rlike(CUES))
    marks = F.filter(F.flatten(F.transform(sentences, _marks)), lambda mark: mark.isNotNull())
    found = docs.select("doc_id", marks.alias("sentences"))
    # Identifiers are joined with a mark on both sides, so that a rule is a plain substring of them.
    start = F.struct(F.concat(F.lit("|"), F.array_join("sentences", "||"), F.lit("|")).alias("left"), F.array().cast("array<string>").alias("licences"))
    rules = F.array(*(F.struct(F.lit(licence).alias("licence"), F.lit("".join(f"|{mark}|" for mark in rule)).alias("wanted")) for licence, rule in RULES))
    matched = F.when(F.size("sentences") > 0, F.array_distinct(F.aggregate(rules, start, _use_rule, lambda state: state["licences"])))
    families = F.transform(matched, lambda licence: F.regexp_extract(licence, rf"^({'|'.join(FAMILIES)})-\d", 1))
    return found.select("doc_id", F.coalesce(F.array_except(matched, families), F.array().cast("array<string>")).alias("licences"), "sentences")


def _use_rule(state: Column, rule: Column) -> Column:
    used = F.struct(F.replace(state["left"], rule["wanted"], F.lit("#")).alias("left"), F.array_append(state["licences"], rule["licence"]).alias("licences"))
    return F.when(F.contains(state["left"], rule["wanted"]), used).otherwise(state)


def _marks(sentence: Column) -> Column:
    """The identifier of a sentence that may be wrapped, or if it is none, those of its lines.

    A copyright line takes any words behind it, so its lines are read one by one too."""
    lines = F.filter(F.split(sentence, LINE_START), lambda s: s.rlike(CUES))
    known = F.transform(F.array(_identify(F.array(sentence))), lambda marks: F.filter(marks, lambda mark: mark != "copyright"))
    return F.flatten(F.transform(known, lambda own: F.when(F.size(own) > 0, own).otherwise(_identify(lines))))


def _normalise(sentence: Column) -> Column:
    plain = F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}.]+|\.(?!\d)", " ")
    return F.trim(F.regexp_replace(plain, " +", " "))


def _identify(sentences: Column) -> Column:
    """The identifiers of the sentences that are known as a whole, or of the licences that they name."""
    plain = F.transform(sentences, _normalise)
    return F.flatten(F.transform(plain, lambda s: F.flatten(F.transform(F.array(_first_fit(s, SENTENCES)), lambda mark: F.when(mark.isNotNull(), F.array(mark)).otherwise(_named(s))))))


def _named(sentence: Column) -> Column:
    short = F.when(F.length(sentence) <= NAMES_LENGTH, sentence)
    names = F.regexp_replace(F.regexp_replace(short, BEFORE_NAMES, ""), AFTER_NAMES, "")
    patterns = {f"named {licence}": pattern for licence, pattern in NAMES.items()}
    marks = F.transform(F.split(names, BETWEEN_NAMES), lambda name: _first_fit(name, patterns))
    return F.flatten(F.transform(F.array(marks), lambda all_marks: F.when(F.forall(all_marks, lambda mark: mark.isNotNull()), all_marks).otherwise(F.array().cast("array<string>"))))


def _first_fit(text: Column, patterns: dict[str, str]) -> Column:
    """The key of the first pattern that fits the whole text."""
    return F.coalesce(*(F.when(text.rlike(f"^(?:{pattern})$"), F.lit(key)) for key, pattern in patterns.items()))
