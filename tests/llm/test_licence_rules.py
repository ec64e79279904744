"""Licences are recognised from file headers and README lines as they are usually written."""

from pathlib import Path

import pytest

from learnlytics.llm.licence_rules import SENTENCES, recognise

APACHE = """   Copyright 2020 The Authors

   Licensed under the Apache License, Version 2.0 (the "License");
   you may not use this file except in compliance with the License.
   You may obtain a copy of the License at

       http://www.apache.org/licenses/LICENSE-2.0

   Unless required by applicable law or agreed to in writing, software
   distributed under the License is distributed on an "AS IS" BASIS,
   WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
   See the License for the specific language governing permissions and
   limitations under the License.
"""
ASF = """Licensed to the Apache Software Foundation (ASF) under one or more
contributor license agreements.  See the NOTICE file distributed with
this work for additional information regarding copyright ownership.
The ASF licenses this file to You under the Apache License, Version 2.0
(the "License"); you may not use this file except in compliance with
the License.  You may obtain a copy of the License at
"""
GPL2 = """    Copyright (C) 2020  The Authors

    This program is free software; you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation; either version 2 of the License, or
    (at your option) any later version.
"""
GPL3 = """    Copyright (C) 2020  The Authors

    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.
"""
LGPL = GPL2.replace("GNU", "GNU Lesser").replace("version 2", "version 2.1").replace("program", "library")
AGPL = GPL3.replace("GNU", "GNU Affero")
MPL = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
MORE_HEADERS = [(LGPL, "LGPL-2.1-or-later"), (AGPL, "AGPL-3.0-or-later"), (MPL, "MPL-2.0"), ("SPDX-License-Identifier: MIT", "MIT")]
HEADERS = [*MORE_HEADERS, (APACHE, "Apache-2.0"), (ASF, "Apache-2.0"), (GPL2, "GPL-2.0-or-later"), (GPL3, "GPL-3.0-or-later")]
LINES = [
    ("This project is licensed under the MIT License - see the LICENSE file for details", "MIT"),
    ("This project is licensed under the MIT License - see the [LICENSE.md](LICENSE.md) file for details.", "MIT"),
    ("Licensed under the [MIT License](LICENSE).", "MIT"),
    ("This software is released\nunder the MIT License.", "MIT"),
    ("The code is available\nunder CC0 1.0.", "CC0-1.0"),
]


@pytest.mark.parametrize("mark", ["", "# ", " * ", "// "])
def test_file_headers(spark, mark):
    texts = [("\n".join((mark + line).rstrip() for line in text.split("\n")), want) for text, want in HEADERS]
    rows = recognise(spark.createDataFrame(texts, "text string, want string")).collect()
    assert [r["licences"] for r in rows] == [[r["want"]] for r in rows]


def test_readme_lines(spark):
    rows = recognise(spark.createDataFrame(LINES, "text string, want string")).collect()
    assert [r["licences"] for r in rows] == [[r["want"]] for r in rows]


#: Licence texts that Debian systems keep, and the licence in each.
TEXTS = Path("/usr/share/common-licenses")
STORED = {
    "Apache-2.0": "Apache-2.0", "Artistic": "Artistic-1.0", "BSD": "BSD-3-Clause", "CC0-1.0": "CC0-1.0", "GFDL-1.2": "GFDL-1.2",
    "GFDL-1.3": "GFDL-1.3", "GPL-1": "GPL-1.0", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-2": "LGPL-2.0", "LGPL-2.1": "LGPL-2.1",
    "LGPL-3": "LGPL-3.0", "MPL-1.1": "MPL-1.1", "MPL-2.0": "MPL-2.0",
}


@pytest.mark.skipif(not TEXTS.is_dir(), reason="this system keeps no licence texts")
def test_whole_licence_texts(spark):
    texts = [(name, (TEXTS / name).read_text("utf-8", "replace")) for name in STORED if (TEXTS / name).exists()]
    rows = recognise(spark.createDataFrame(texts, "name string, text string")).collect()
    assert {r["name"]: r["licences"] for r in rows} == {name: [STORED[name]] for name, _ in texts}


def test_expressions_and_gaps(spark):
    notice = "Permission is hereby granted"
    texts = [
        ("// SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR BSD-2-Clause */", ["GPL-2.0-only", "BSD-2-Clause"]),
        (f"# SPDX-License-Identifier: Apache-2.0.\n{notice}", ["Apache-2.0"]),
        # A statement between two parts of a licence text keeps them apart.
        ("\n\n".join([SENTENCES["mit-grant"], "Licensed under CC0 1.0", SENTENCES["mit-notice"]]), ["CC0-1.0"]),
    ]
    rows = recognise(spark.createDataFrame(texts, "text string, want array<string>")).collect()
    assert [r["licences"] for r in rows] == [r["want"] for r in rows]
