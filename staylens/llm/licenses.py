"""Licences recognised by their sentences.

A text is cut into sentences, and each known one becomes its identifier.  Rules,
each a run of identifiers, are then matched against the text's identifiers in order:
at every place the first rule of the list that fits wins, so a full licence text
comes before the notices that only name it.  Everything runs as column expressions
inside the scan; only texts with a telling word are cut up at all.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def _licence_names() -> dict[str, str]:
    """Names of licences, without the words that ``FILLERS`` leaves out, and their identifiers."""
    names = {
        "mit": "MIT", "expat": "MIT", "isc": "ISC", "unlicense": "Unlicense", "apache 2 0": "Apache-2.0", "apache 2": "Apache-2.0",
        "bsd 2 clause": "BSD-2-Clause", "2 clause bsd": "BSD-2-Clause", "simplified bsd": "BSD-2-Clause",
        "bsd 3 clause": "BSD-3-Clause", "3 clause bsd": "BSD-3-Clause", "new bsd": "BSD-3-Clause", "modified bsd": "BSD-3-Clause",
        "cc0": "CC0-1.0", "cc0 1 0": "CC0-1.0", "cc0 1 0 universal": "CC0-1.0", "creative commons zero": "CC0-1.0",
        "creative commons zero 1 0 universal": "CC0-1.0", "creative commons cc0 1 0 universal": "CC0-1.0",
    }
    for number in ("1 1", "2 0", "2"):
        for name in ("mpl", "mozilla public"):
            names[f"{name} {number}"] = "MPL-1.1" if number == "1 1" else "MPL-2.0"
    for short, long, numbers in (("gpl", "general public", ("2.0", "3.0")), ("agpl", "affero general public", ("3.0",)),
                                 ("lgpl", "lesser general public", ("2.1", "3.0")), ("lgpl", "library general public", ("2.0",))):
        for number in numbers:
            for name in (short, long, f"{long} {short}"):
                for written in {number.replace(".", " "), number.removesuffix(".0").replace(".", " ")}:
                    for end in ("", " only"):
                        names[f"{name} {written}{end}"] = f"{short.upper()}-{number}-only"
                    for end in ("or later", "or any later", "or at your option any later"):
                        names[f"{name} {written} {end}"] = f"{short.upper()}-{number}-or-later"
    kinds = {"by": ["attribution"], "by nc": ["attribution noncommercial", "attribution non commercial"],
             "by sa": ["attribution sharealike", "attribution share alike"],
             "by nd": ["attribution noderivatives", "attribution noderivs", "attribution no derivatives"],
             "by nc sa": ["attribution noncommercial sharealike", "attribution non commercial share alike"],
             "by nc nd": ["attribution noncommercial noderivatives", "attribution noncommercial noderivs",
                          "attribution non commercial no derivatives"]}
    for short, longs in kinds.items():
        for number in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            end = number.replace(".", " ")
            for name in (f"cc {short}", f"creative commons {short}", *(f"creative commons {long}" for long in longs)):
                for again in ("", f" cc {short}", f" cc {short} {end}"):
                    names[f"{name} {end}{again}"] = f"CC-{short.upper().replace(' ', '-')}-{number}"
    # A choice between two licences is named as one.
    for apache in ("apache 2 0", "apache 2"):
        for choice in (f"{apache} or mit", f"mit or {apache}", f"{apache} mit", f"mit {apache}"):
            for start in ("", "either "):
                for end in ("", " at your option"):
                    names[f"{start}{choice}{end}"] = "Apache-2.0 OR MIT"
    return names


#: How a notice leads to the name of its licence, in normal form.
LEAD = (r"^(?:(?:this|these|the|our|all|its) (?:[^ ]+ ){0,4}?(?:is|are) |(?:it|content|contents|code) (?:is|are) )?(?:free software )?(?:dual )?"
        r"(?:licensed|released|distributed|published|provided|shared|available|made available) under |^spdx license identifier ")
#: A line that only names a licence, in normal form.
TITLE = r"^(?:the )?(?:[^ ]+ ){1,6}license(?: version)?(?: [0-9]+)*$|^license(?: [^ ]+){1,6}$"
#: What can follow the name in a notice.
REMARK = r" (?:please )?(?:see|refer to|read|found in|a copy of|for (?:more |further )?(?:details|information)) .*$"
#: Words of licence names that tell nothing apart; a "v" before a number is one too.
FILLERS = r"\b(?:the|a|an|terms|conditions|and|of|gnu|license|version|international|unported|v)\b|v(?=\d)"

#: Sentences of licences and licence notices, in normal form: lower case, single
#: spaces, no punctuation, American spelling.
SENTENCES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction including without limitation the "
    "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
    "persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions "
    "of the software": "mit-notice",
    "you may not use this file except in compliance with the license": "apache-compliance",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
    "provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "this source code form is subject to the terms of the mozilla public license v": "mpl2-notice",
    "this is free and unencumbered software released into the public domain": "unlicense-grant",
    "the person who associated a work with this deed has dedicated the work to the public domain by waiving all of his or "
    "her rights to the work worldwide under copyright law including all related and neighboring rights to the extent "
    "allowed by law": "cc0-deed",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following "
    "disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
    "following disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission": "bsd-names",
    "apache license version 2 0 january 2004 http www apache org licenses": "Apache-2.0-name",
    "gnu general public license version 2 june 1991": "GPL-2.0-only-name",
    "gnu general public license version 3 29 june 2007": "GPL-3.0-only-name",
    "gnu affero general public license version 3 19 november 2007": "AGPL-3.0-only-name",
    "gnu lesser general public license version 2 1 february 1999": "LGPL-2.1-only-name",
    "gnu lesser general public license version 3 29 june 2007": "LGPL-3.0-only-name",
    "all rights reserved": "reserved",
    **{f"this {work} is free software you can redistribute it and or modify it under the terms of the gnu {name} license as "
       f"published by the free software foundation either version {number.removesuffix('.0').replace('.', ' ')} of the license "
       "or at your option any later version": f"{short}-{number}-or-later-name"
       for work in ("program", "library", "file", "software")
       for short, name, number in (
           ("GPL", "general public", "2.0"), ("GPL", "general public", "3.0"), ("AGPL", "affero general public", "3.0"),
           ("LGPL", "library general public", "2.0"), ("LGPL", "lesser general public", "2.1"),
           ("LGPL", "lesser general public", "3.0"))},
    **{f"licensed under {name}": f"{licence.replace(' ', '-')}-name" for name, licence in _licence_names().items()},
}

#: Runs of sentence identifiers and the licence they stand for; earlier rules win.
RULES = [
    (("mit-grant", "mit-notice"), "MIT"),
    (("bsd-grant", "bsd-source", "bsd-binary", "bsd-names"), "BSD-3-Clause"),
    (("bsd-grant", "bsd-source", "bsd-binary"), "BSD-2-Clause"),
    (("Apache-2.0-name", "apache-compliance"), "Apache-2.0"),
    (("isc-grant",), "ISC"),
    (("mpl2-notice",), "MPL-2.0"),
    (("unlicense-grant",), "Unlicense"),
    (("cc0-deed",), "CC0-1.0"),
    *(((f"{licence.replace(' ', '-')}-name",), licence) for licence in dict.fromkeys(_licence_names().values())),
    (("reserved",), "all-rights-reserved"),
]

#: Every known sentence has one of these; other texts and sentences need no closer look.
TELLING = r"licen[sc]e|permission|conditions|copyright|reserved|public domain|(?:released|distributed|published|provided|shared|available) under"
#: A sentence ends at a line break or at punctuation before white space; list marks start one.
LINE_ENDS = r"\n|(?<=[.;:!?])(?<!identifier:|license:|free software:)\s+"
#: In running text, a single line break is a space, and a semicolon does not end the sentence.
PARAGRAPH_ENDS = r"\n\s*\n|(?<=[.:!?])(?<!identifier:|license:|free software:)\s+"


def _map(pairs: dict[str, str]) -> Column:
    return F.create_map(*map(F.lit, chain.from_iterable(pairs.items())))


def normal_form(sentence: Column) -> Column:
    """A lower-case sentence as in ``SENTENCES``: without punctuation, list numbers and spelling variants.

    Notices all begin with "licensed under" and a name without ``FILLERS``.
    """
    words = F.trim(F.regexp_replace(sentence, r"[^\p{L}\p{N}]+", " "))
    plain = F.regexp_replace(F.regexp_replace(words, "licen[cs]e", "license"), r"^[0-9a-z] (?=redistribution|neither)", "")
    name = F.regexp_replace(F.regexp_replace(F.regexp_replace(plain, LEAD, ""), REMARK, ""), FILLERS, " ")
    notice = F.concat(F.lit("licensed under "), F.trim(F.regexp_replace(name, " +", " ")))
    return F.when(plain.rlike(f"{LEAD}|{TITLE}"), notice).otherwise(plain)


def sentence_ids(lowered: Column, ends: str) -> Column:
    """Identifiers of the known sentences of a lower-case text, in order."""
    telling = F.filter(F.split(lowered, ends), lambda sentence: sentence.rlike(TELLING))
    ids = F.transform(telling, lambda sentence: F.element_at(_map(SENTENCES), normal_form(sentence)))
    return F.filter(ids, lambda found: found.isNotNull())


def licenses_of(text: Column) -> Column:
    """The distinct licences of a text in the order found; an empty array for none and for null."""
    lowered = F.lower(text)
    # Both ways of cutting are read: notices are lines of their own, full texts are wrapped.
    ids = F.concat(sentence_ids(lowered, LINE_ENDS), F.array(F.lit("|")), sentence_ids(lowered, PARAGRAPH_ENDS))
    forms = {"".join(f"{sentence} " for sentence in run): name for run, name in RULES}
    matches = F.regexp_extract_all(F.concat(F.array_join(ids, " "), F.lit(" ")), F.lit(r"(?<!\S)(?:" + "|".join(forms) + ")"), F.lit(0))
    found = F.array_distinct(F.transform(matches, lambda match: F.element_at(_map(forms), match)))
    return F.when(lowered.rlike(TELLING), found).otherwise(F.array().cast("array<string>"))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id, licenses`` for every row of ``docs``; repeated rows are scanned alike."""
    return docs.select("doc_id", licenses_of(F.col("text")).alias("licenses"))
