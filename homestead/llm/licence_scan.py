"""Licences of documents, recognised by the sentences that state them.

Texts are reduced to their lower-case letters and digits, and to breaks where a line
or a sentence ends. A known sentence counts where it stands between two breaks. There
may be breaks within it as well, so notices are also found when they are wrapped over
lines, with or without comment marks. What a document states then follows from the
order of the known sentences in it: a rule names a licence by one or more
sentences in a row, with any others between them ignored. Longer rules come first.
Known sentences may have a gap, written ``{}``, for the name of a program or its owner.

Null and empty texts have no licences. A licence stated twice is listed once.
SPDX lines name a single licence; expressions that combine several aren't read.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Licences whose usual notice has one wording, by the name and versions it gives.
FREE_SOFTWARE = {
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}
_FREE = "{} is free software: you can redistribute it and/or modify it under the terms of the GNU "
LATER = {
    f"{licence}-or-later": f"{_FREE}{name} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
    for licence, (name, version) in FREE_SOFTWARE.items()
}
ONLY = {
    f"{licence}-only": f"{_FREE}{name} version {version} as published by the Free Software Foundation."
    for licence, (name, version) in FREE_SOFTWARE.items()
}
SPDX = {
    licence: f"SPDX-License-Identifier: {licence}"
    for licence in ("MIT", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "ISC", "MPL-2.0", "EPL-2.0", "Unlicense", *LATER, *ONLY)
}

#: Licence sentences by identifier.
SENTENCES = {
    "mit_named": "Released under the MIT License.",
    "mit_licensed": "Licensed under the MIT License.",
    "mit_grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit_notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "apache_named": "Licensed under the Apache License, Version 2.0.",
    "apache_grant": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    "apache_copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "gpl3_named": "This work is licensed under the GNU General Public License, version 3.",
    "by_nc_named": "Licensed under CC BY-NC 4.0.",
    "by_named": "Licensed under CC BY 4.0.",
    "by_sa_named": "Licensed under CC BY-SA 4.0.",
    "bsd_grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd_names": "Neither the name of {} nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "bsd_author": "The name of {} may not be used to endorse or promote products derived from this software without specific prior written permission.",
    "isc_grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "mpl_form": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "epl_terms": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at {}",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "reserved": "All rights reserved.",
    **{f"notice_{licence}": sentence for licence, sentence in (LATER | ONLY).items()},
    **{f"spdx_{licence}": sentence for licence, sentence in SPDX.items()},
}

#: Licences and the sentences that state them, in order.
RULES = (
    ("MIT", ("mit_grant", "mit_notice")),
    ("MIT", ("mit_grant",)),
    ("MIT", ("mit_named",)),
    ("MIT", ("mit_licensed",)),
    ("Apache-2.0", ("apache_grant", "apache_copy")),
    ("Apache-2.0", ("apache_grant",)),
    ("Apache-2.0", ("apache_named",)),
    ("GPL-3.0-only", ("gpl3_named",)),
    ("CC-BY-NC-4.0", ("by_nc_named",)),
    ("CC-BY-4.0", ("by_named",)),
    ("CC-BY-SA-4.0", ("by_sa_named",)),
    ("BSD-3-Clause", ("bsd_grant", "bsd_names")),
    ("BSD-3-Clause", ("bsd_grant", "bsd_author")),
    ("BSD-2-Clause", ("bsd_grant",)),
    ("ISC", ("isc_grant",)),
    ("MPL-2.0", ("mpl_form",)),
    ("EPL-2.0", ("epl_terms",)),
    ("Unlicense", ("unlicense",)),
    ("all-rights-reserved", ("reserved",)),
    *[(licence, (f"notice_{licence}",)) for licence in LATER | ONLY],
    *[(licence, (f"spdx_{licence}",)) for licence in SPDX],
)
#: Every known sentence holds one of these, so other texts needn't be cut up.
CUES = "(?i)licens|permission|redistribut|reserved|unencumbered"
#: What a gap may hold: up to so many words, also over several lines.
GAP = r"[a-z0-9]+(?:[ \n][a-z0-9]+){0,11}?"
#: Words that begin a comment line in some languages; other comment marks have no letters.
COMMENT_WORDS = "(?m)^ ?(?:rem|dnl|c)\\b"


def _fixed_map(pairs: list[tuple[Column, Column]]) -> Column:
    return F.create_map(*[x for pair in pairs for x in pair])


def _with_breaks(text: Column) -> Column:
    """Lower-case letters and digits, with one line end wherever a line or sentence ends, and at both ends."""
    ends = F.regexp_replace(F.concat(F.lit("\n"), F.lower(text), F.lit("\n")), r"[.!?:][\x20\t]|\r", "\n")
    words = F.regexp_replace(F.regexp_replace(ends, r"[^a-z0-9\n]+", " "), COMMENT_WORDS, "")
    return F.regexp_replace(words, r" ?\n[ \n]*", "\n")


def _plain(sentence: str) -> str:
    return " ".join(re.findall("[a-z0-9]+|{}", sentence.lower()))


def known_sentences(text: Column) -> Column:
    """Identifiers of the known licence sentences in a text, in order."""
    # What comes before a leading gap doesn't matter, so such sentences may begin within a line.
    plain = {name: _plain(sentence).removeprefix("{} ") for name, sentence in SENTENCES.items()}
    within = {name for name, sentence in SENTENCES.items() if sentence.startswith("{}")}
    known = _fixed_map([(F.lit(sentence), F.lit(name)) for name, sentence in plain.items() if "{}" not in sentence])

    def any_of(names: set[str]) -> str:
        # Longer ones first: a line may end where a shorter sentence would.
        longest = sorted((plain[name] for name in names), key=len, reverse=True)
        return "(?:" + "|".join(sentence.replace(" ", r"[ \n]").replace("{}", GAP) for sentence in longest) + r")(?=\n)"

    def identified(sentence: Column) -> Column:
        words = F.translate(sentence, "\n", " ")
        with_gap = [F.when(words.rlike("^" + p.replace("{}", ".+") + "$"), name) for name, p in plain.items() if "{}" in p]
        return F.coalesce(known[words], *with_gap)

    pattern = rf"(?<=\n){any_of(plain.keys() - within)}|(?<=[ \n]){any_of(within)}"
    found = F.regexp_extract_all(_with_breaks(text), F.lit(pattern), F.lit(0))
    return F.when(text.rlike(CUES), F.transform(found, identified)).otherwise(F.array().cast("array<string>"))


def with_licences(docs: DataFrame) -> DataFrame:
    """Adds ``sentences`` (identifiers in order) and ``licences`` (distinct, in order of first mention)."""
    rules = sorted(RULES, key=lambda rule: -len(rule[1]))
    stated = _fixed_map([(F.lit(" ".join(names)), F.lit(licence)) for licence, names in rules])
    pattern = r"\b(?:" + "|".join(" ".join(names) for _, names in rules) + r")\b"
    matched = F.regexp_extract_all(F.array_join("sentences", " "), F.lit(pattern), F.lit(0))
    return docs.withColumn("sentences", known_sentences(F.coalesce("text", F.lit("")))).withColumn(
        "licences", F.array_distinct(F.transform(matched, lambda names: stated[names]))
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document states, and the sentences that say so."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return with_licences(docs).select("doc_id", "licences", "sentences")
