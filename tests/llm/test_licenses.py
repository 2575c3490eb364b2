"""Licences: notices, wrapped full texts, rule order and odd rows.  Texts around the licences are made up."""

from __future__ import annotations

import re

from pyspark.sql import functions as F
from rows import no_documents, odd_documents

from staylens.llm.licenses import RULES, SENTENCES, TELLING, licenses_of, scan_licenses

BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
NAMES = """3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""


def found(spark, *texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    return [row.found for row in rows.orderBy("i").select(licenses_of(F.col("text")).alias("found")).collect()]


def test_notices_and_full_texts(spark):
    assert found(spark, "no end here\nReleased under the MIT License.\nMore.", BSD, BSD + NAMES,
                 "Licensed under the Apache Licence, Version 2.0. All rights reserved.", "A license to fish.",
                 "ALL RIGHTS RESERVED", "We talk about all rights reserved by others.") == [
        ["MIT"], ["BSD-2-Clause"], ["BSD-3-Clause"], ["Apache-2.0", "all-rights-reserved"], [], ["all-rights-reserved"], []]


def test_usual_notices(spark):
    notices = {
        "This work is licensed under a Creative Commons Attribution 4.0 International License": "CC-BY-4.0",
        "This work is licensed under CC BY 4.0": "CC-BY-4.0",
        "The text is available under the Creative Commons Attribution-ShareAlike 3.0 Unported License.": "CC-BY-SA-3.0",
        "Licensed under the GNU General Public License, version 3": "GPL-3.0-only",
        "This program is distributed under the GPLv2 or later.": "GPL-2.0-or-later",
        "Released under the Apache License, Version 2.0": "Apache-2.0",
        "This project is released under the MIT License": "MIT",
        "SPDX-License-Identifier: LGPL-2.1-only": "LGPL-2.1-only",
        "Licensed under the GNU Affero General Public License v3.0.": "AGPL-3.0-only",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "MPL-2.0",
        "Released under the ISC license.": "ISC",
        "Released under CC0 1.0.": "CC0-1.0",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
        "This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public\n"
        "License as published by the Free Software Foundation; either\nversion 2.1 of the License, or (at your option) any later "
        "version.": "LGPL-2.1-or-later",
    }
    assert dict(zip(notices, found(spark, *notices))) == {text: [name] for text, name in notices.items()}
    assert found(spark, "This project is not licensed under the MIT License.", "Released under pressure.") == [[], []]


def test_every_sentence_is_telling_and_used(spark):
    assert all(re.search(TELLING, sentence) for sentence in SENTENCES)
    assert {name for run, _ in RULES for name in run} == set(SENTENCES.values())
    assert all(len(names) >= 1 for names in found(spark, *(s for s, name in SENTENCES.items() if name.endswith("name"))))


def test_odd_rows(spark):
    rows = scan_licenses(odd_documents(spark)).collect()
    assert len(rows) == 10 and all(row.licenses == [] for row in rows)
    assert scan_licenses(no_documents(spark)).collect() == []


def test_usual_notices_titles_and_opening_lines(spark):
    gpl = ("This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License "
           "as published by\nthe Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.")
    cases = {
        gpl: ["GPL-3.0-or-later"],
        "This software is licensed under the MIT license, see LICENSE for details.": ["MIT"],
        "Licensed under either of Apache License, Version 2.0 or MIT license at your option.": ["Apache-2.0 OR MIT"],
        "Some text.\n\nMIT License\n\nMore text.": ["MIT"],
        "License: MIT": ["MIT"],
        "   GNU GENERAL PUBLIC LICENSE\n     Version 3, 29 June 2007\n\n Copyright (C)": ["GPL-3.0-only"],
        "      Apache License\n    Version 2.0, January 2004\n  http://www.apache.org/licenses/\n\n   TERMS": ["Apache-2.0"],
        "The driving license\nwas lost. Her license: valid until May. We talked about the MIT license and its history for hours.": [],
        "word " * 100_000 + "\nMIT License": ["MIT"],
    }
    rows = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    found = {r.doc_id: r.licenses for r in scan_licenses(rows).collect()}
    assert [found[i] for i in range(len(cases))] == list(cases.values())
