"""Recognise licences from the sentences that state them.

A text is cut into sentences. Each sentence, in lower case and without
punctuation, is looked up among the known licence sentences and becomes an
identifier. Ordered rules then look for sequences of identifiers: a rule takes
what it matches out of the sequence, so the rules for whole licence texts come
before those for single statements.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: How licences are named in a one-sentence statement.
NAMES = {
    "MIT": ["the mit license", "mit"],
    "Apache-2.0": ["the apache license version 2 0", "the apache license 2 0", "apache 2 0"],
    "GPL-2.0": ["the gnu general public license version 2", "gpl 2 0", "gplv2"],
    "GPL-3.0": ["the gnu general public license version 3", "gpl 3 0", "gplv3"],
    "LGPL-3.0": ["the gnu lesser general public license version 3", "lgpl 3 0"],
    "AGPL-3.0": ["the gnu affero general public license version 3", "agpl 3 0"],
    "BSD-2-Clause": ["the bsd 2 clause license", "the simplified bsd license"],
    "BSD-3-Clause": ["the bsd 3 clause license", "the new bsd license"],
    "MPL-2.0": ["the mozilla public license version 2 0", "mpl 2 0"],
    "CC0-1.0": ["cc0 1 0"],
    "CC-BY-4.0": ["cc by 4 0", "a creative commons attribution 4 0 international license"],
    "CC-BY-SA-4.0": ["cc by sa 4 0", "a creative commons attribution sharealike 4 0 international license"],
    "CC-BY-NC-4.0": ["cc by nc 4 0", "a creative commons attribution noncommercial 4 0 international license"],
    "CC-BY-ND-4.0": ["cc by nd 4 0", "a creative commons attribution noderivatives 4 0 international license"],
}
SUBJECTS = ["", "this work is ", "this software is ", "this project is ", "this file is ", "this document is ", "the code is "]
STATEMENTS = ["licensed under ", "released under ", "distributed under ", "available under ", "published under "]

#: What may follow the licence in a statement: a short name for it, a link, or where to read it.
ENDINGS = r"^(.{0,60}\bunder .{3,99}?) (?:the license|(?<=license )license(?: md| txt)?|https? .*|see (?:the )?(?:file |accompanying )?(?:license|copying)\b.*)$"

#: Sentences of the common licence texts and file headers, as they are cut at colons and semicolons.
SENTENCES = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "as-is": "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-endorse": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "apache-header": "you may not use this file except in compliance with the license",
    "asf-grant": "the asf licenses this file to you under the apache license version 2 0",
    "mpl2-header": "this source code form is subject to the terms of the mozilla public license v",
    "artistic-item": "it also means that recipients of the item may redistribute it under the same conditions they received it",
    "cc0-scope": "a work made available under cc0 may be protected by copyright and related or neighboring rights copyright and related rights",
    "version-2-or-later": "either version 2 of the license or at your option any later version",
    "version-2-1-or-later": "either version 2 1 of the license or at your option any later version",
    "version-3-or-later": "either version 3 of the license or at your option any later version",
}

#: Headings of whole licence texts.
TITLES = {
    "Apache-2.0": "apache license version 2 0 january 2004 http www apache org licenses",
    "Artistic-1.0": "the artistic license",
    "GFDL-1.2": "gnu free documentation license version 1 2 november 2002",
    "GFDL-1.3": "gnu free documentation license version 1 3 3 november 2008",
    "GPL-1.0": "gnu general public license version 1 february 1989",
    "GPL-2.0": "gnu general public license version 2 june 1991",
    "GPL-3.0": "gnu general public license version 3 29 june 2007",
    "LGPL-2.0": "gnu library general public license version 2 june 1991",
    "LGPL-2.1": "gnu lesser general public license version 2 1 february 1999",
    "LGPL-3.0": "gnu lesser general public license version 3 29 june 2007",
    "AGPL-3.0": "gnu affero general public license version 3 19 november 2007",
    "MPL-1.1": "mozilla public license version 1 1",
    "MPL-2.0": "mozilla public license version 2 0",
}

#: Licences whose file headers name the terms first and then a version, with these names and versions.
FAMILIES = {
    "GPL": ("gnu general public license", ["2", "3"]),
    "LGPL": ("gnu lesser general public license", ["2-1", "3"]),
    "LGPL-library": ("gnu library general public license", ["2"]),
    "AGPL": ("gnu affero general public license", ["3"]),
}

#: The organisation in the last clause of BSD licences.
ORGANISATION = r"^neither the names? of .{1,120}? nor the names of (?:its|their|other|any) contributors"

#: A licence expression in a file header.
SPDX = r"SPDX-License-Identifier:[ \t]*(\(*[\w.+-]+\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+-]+\)*)*)"

#: Licence and the identifiers that state it, one after the other. The first rules go first.
RULES = [
    ("MIT", ["mit-grant", "mit-notice", "as-is"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("ISC", ["isc-grant"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("Apache-2.0", ["Apache-2.0", "apache-header"]),
    ("Apache-2.0", ["asf-grant"]),
    ("MPL-2.0", ["mpl2-header"]),
    ("Artistic-1.0", ["title-Artistic-1.0", "artistic-item"]),
    ("CC0-1.0", ["cc0-scope"]),
    *((name, [name]) for name in NAMES),
]

#: A text without any of these words states no known licence. Line breaks and comment marks may stand between two words.
HINT = r"(?i)licen[sc]|(?:released|distributed|available|published)[^a-z0-9]+under|redistribut|permission|without[^a-z0-9]+warranty"


def header_sentences() -> dict[str, str]:
    """Sentences that offer a program under the terms of a licence, by identifier.

    The version follows after a semicolon, in a sentence of its own, or after a comma in the same one.
    """
    out = {}
    for family, (name, versions) in FAMILIES.items():
        terms = f"you can redistribute it and or modify it under the terms of the {name} as published by the free software foundation"
        out[f"{family}-terms"] = terms
        out |= {f"{family}-terms-{v}": f"{terms} {SENTENCES[f'version-{v}-or-later']}" for v in versions}
    for version in ("1.2", "1.3"):
        number = version.replace(".", " ")
        out[f"GFDL-terms-{version}"] = f"permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license version {number} or any later version published by the free software foundation"
    return out


def rules() -> list[tuple[str, list[str]]]:
    """All rules, first those of whole texts: these end with a file header to copy, which states nothing of its own."""
    headers = {}
    for family, (_, versions) in FAMILIES.items():
        for v in versions:
            licence = f"{family.split('-')[0]}-{v.replace('-', '.') if '-' in v else v + '.0'}"
            headers[licence] = [[f"{family}-terms", f"version-{v}-or-later"], [f"{family}-terms-{v}"]]
    headers |= {f"GFDL-{v}": [[f"GFDL-terms-{v}"]] for v in ("1.2", "1.3")}
    whole = [(name, [f"title-{name}", *header]) for name, found in headers.items() for header in found]
    whole.append(("GPL-1.0", ["title-GPL-1.0", "GPL-terms"]))
    titles = [(name, [f"title-{name}"]) for name in TITLES if name != "Artistic-1.0"]
    return whole + titles + [(f"{name}-or-later", header) for name, found in headers.items() for header in found] + RULES


def known_sentences() -> dict[str, str]:
    """Identifier of every known sentence."""
    headings = {text: f"title-{name}" for name, text in TITLES.items()} | {text: i for i, text in header_sentences().items()}
    stated = headings | {s + verb + name: licence for licence, names in NAMES.items() for name in names for s in SUBJECTS for verb in STATEMENTS}
    return stated | {text: identifier for identifier, text in SENTENCES.items()}


def sentence_ids(text: Column, ends: str) -> Column:
    """Identifiers of the known sentences of a text, in their order."""
    known = F.create_map(*[F.lit(x) for pair in known_sentences().items() for x in pair])
    words = lambda s: F.trim(F.regexp_replace(F.lower(s), "[^a-z0-9]+", " "))
    plain = lambda s: F.regexp_replace(F.regexp_replace(words(s), ENDINGS, "$1"), ORGANISATION, "neither the name of the copyright holder nor the names of its contributors")
    hinted = F.filter(F.split(text, ends), lambda s: s.rlike(HINT))
    return F.filter(F.transform(hinted, lambda s: F.try_element_at(known, plain(s))), lambda i: i.isNotNull())


def match_rules(ids: Column) -> Column:
    """Licences that the rules find in a sequence of identifiers. What a rule takes out leaves a gap that no other rule spans."""
    known = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(f"|{'||'.join(sequence)}|").alias("sequence")) for name, sequence in rules()])
    start = F.struct(F.concat(F.lit("|"), F.array_join(ids, "||"), F.lit("|")).alias("left"), F.array().cast("array<string>").alias("licences"))

    def apply(state: Column, rule: Column) -> Column:
        found = F.contains(state["left"], rule["sequence"])
        return F.struct(
            F.replace(state["left"], rule["sequence"], F.lit("#")).alias("left"),
            F.when(found, F.array_union(state["licences"], F.array(rule["name"]))).otherwise(state["licences"]).alias("licences"),
        )

    return F.aggregate(known, start, apply)["licences"]


def declared(text: Column) -> Column:
    """Identifiers in a text's SPDX lines; exceptions to a licence aren't licences."""
    lines = F.regexp_replace(F.array_join(F.regexp_extract_all(text, F.lit(SPDX), 1), " "), r"\bWITH\s+\S+", " ")
    names = F.transform(F.regexp_extract_all(lines, F.lit(r"([\w.+-]+)"), 1), lambda name: F.regexp_replace(name, r"\.+$", ""))
    return F.array_distinct(F.filter(names, lambda name: ~name.isin("AND", "OR", "")))


def recognise(df: DataFrame, text: str = "text", result: str = "licences", sentences: str = "licence_sentences") -> DataFrame:
    """Add the licences each text states, and the identifiers of its licence sentences.

    Sentences end at a full stop, colon, semicolon or blank line; a line of
    comment marks alone is blank too. Licence texts
    are often wrapped, and statements often stand on a line of their own after
    a line without a full stop; so the text is read once with line breaks as
    spaces and once with line breaks as ends, and the reading that knows more
    sentences counts. SPDX lines name licences too, as they are written there. Null, empty and other texts without a known sentence have
    two empty arrays. Columns already named like the new ones are replaced.
    """
    ends = r"[.:;]+(?=\s|$)|\n[^a-zA-Z0-9]*\n"
    body = F.when(F.col(text).rlike(HINT), F.col(text)).otherwise("")
    joined, lines = sentence_ids(body, ends), sentence_ids(body, ends + r"|\n")
    found = df.withColumn(sentences, F.when(F.size(lines) > F.size(joined), lines).otherwise(joined))
    none = F.array().cast("array<string>")
    stated = F.when(F.size(sentences) > 0, match_rules(F.col(sentences))).otherwise(none)
    named = F.when(F.contains(F.col(text), F.lit("SPDX-License-Identifier:")), declared(F.col(text))).otherwise(none)
    return found.withColumn(result, F.array_union(stated, named))


def scan_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences stated in every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return recognise(docs).select("doc_id", "source", "licences", "licence_sentences")
