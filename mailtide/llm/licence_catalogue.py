"""Catalogue of known licence sentences and the rules that map sentence sequences to licences."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

# Ordered from least to most restrictive.
CATEGORIES = ("public-domain", "permissive", "copyleft", "restricted", "proprietary")


@dataclass(frozen=True)
class LicenceRule:
    """Matches texts containing ``sentences`` in order, separated by at most ``gap`` other sentences."""

    licence: str
    category: str
    sentences: Sequence[str]
    gap: int = 1


@dataclass(frozen=True)
class LicenceCatalogue:
    """Named licence sentences with their wording variants, and the rules that match them.

    ``cues`` are optional prefilter keywords. If set, every text that matches a rule must contain
    one of them once lowercased, because other texts are skipped before sentence splitting.
    """

    sentences: Mapping[str, Sequence[str]]
    rules: Sequence[LicenceRule]
    cues: Sequence[str] = ()

    def __post_init__(self) -> None:
        if any(not name or " " in name for name in self.sentences):
            raise ValueError("Sentence names must be single words")
        for rule in self.rules:
            has_known_sentences = rule.sentences and set(rule.sentences) <= set(
                self.sentences
            )
            if not has_known_sentences or rule.category not in CATEGORIES:
                raise ValueError(
                    f"The rule for {rule.licence} has an unknown sentence or category"
                )


# Maps each SPDX identifier to its category, followed by the aliases used in one-line notices.
LICENCES = {
    "CC0-1.0": ("public-domain", "CC0", "CC0 1.0 Universal"),
    "Unlicense": ("public-domain",),
    "MIT": ("permissive",),
    "ISC": ("permissive",),
    "BSD-2-Clause": ("permissive", "2-clause BSD", "Simplified BSD"),
    "BSD-3-Clause": ("permissive", "3-clause BSD", "New BSD"),
    "Apache-2.0": ("permissive", "Apache Software License 2.0"),
    "CC-BY-4.0": ("permissive", "Creative Commons Attribution 4.0"),
    "MPL-2.0": ("copyleft", "Mozilla Public License 2.0"),
    "LGPL-2.1": ("copyleft", "GNU LGPL 2.1", "GNU Lesser General Public License 2.1"),
    "LGPL-3.0": ("copyleft", "GNU LGPL 3", "GNU Lesser General Public License 3"),
    "GPL-2.0": ("copyleft", "GNU GPL 2", "GNU General Public License 2"),
    "GPL-3.0": ("copyleft", "GNU GPL 3", "GNU General Public License 3"),
    "AGPL-3.0": ("copyleft", "GNU AGPL 3", "GNU Affero General Public License 3"),
    "CC-BY-SA-3.0": ("copyleft", "Creative Commons Attribution-ShareAlike 3.0"),
    "CC-BY-SA-4.0": ("copyleft", "Creative Commons Attribution-ShareAlike 4.0"),
    "CC-BY-ND-4.0": ("restricted", "Creative Commons Attribution-NoDerivatives 4.0"),
    "CC-BY-NC-4.0": ("restricted", "Creative Commons Attribution-NonCommercial 4.0"),
    "CC-BY-NC-SA-4.0": (
        "restricted",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0",
    ),
    "CC-BY-NC-ND-4.0": (
        "restricted",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0",
    ),
}

# Full name, version and date of each GNU licence, as used in its file header and title.
GNU_HEADERS = {
    "LGPL-2.1": ("Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": ("Lesser General Public License", "3", "29 June 2007"),
    "GPL-2.0": ("General Public License", "2", "June 1991"),
    "GPL-3.0": ("General Public License", "3", "29 June 2007"),
    "AGPL-3.0": ("Affero General Public License", "3", "19 November 2007"),
}
GNU_GRANT = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the"
    " GNU {name} as published by the Free Software Foundation, either version {version} of the"
    " License, or (at your option) any later version."
)

# Sentences taken from the full licence texts and their standard headers.
TEXT_SENTENCES = {
    "rights-reserved": "All rights reserved.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of"
    ' this software and associated documentation files (the "Software"), to deal in the Software'
    " without restriction, including without limitation the rights to use, copy, modify, merge,"
    " publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to"
    " whom the Software is furnished to do so, subject to the following conditions:",
    "mit-condition": "The above copyright notice and this permission notice shall be included in"
    " all copies or substantial portions of the Software.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose"
    " with or without fee is hereby granted, provided that the above copyright notice and this"
    " permission notice appear in all copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification,"
    " are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list"
    " of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this"
    " list of conditions and the following disclaimer in the documentation and/or other materials"
    " provided with the distribution.",
    "bsd-no-endorsement": "Neither the name of the copyright holder nor the names of its"
    " contributors may be used to endorse or promote products derived from this software without"
    " specific prior written permission.",
    "bsd-disclaimer": 'This software is provided by the copyright holders and contributors "as is"'
    " and any express or implied warranties, including, but not limited to, the implied warranties"
    " of merchantability and fitness for a particular purpose are disclaimed.",
    "apache-grant": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not'
    " use this file except in compliance with the License.",
    "apache-title": "Apache License.",
    "apache-edition": "Version 2.0, January 2004.",
    "apache-terms": "Terms and conditions for use, reproduction, and distribution.",
    "gnu-no-warranty": "This program is distributed in the hope that it will be useful, but without"
    " any warranty; without even the implied warranty of merchantability or fitness for a"
    " particular purpose.",
    "mpl-grant": "This Source Code Form is subject to the terms of the Mozilla Public License,"
    " v. 2.0.",
    "mpl-title": "Mozilla Public License Version 2.0.",
    "definitions": "Definitions.",
    "unlicense-release": "This is free and unencumbered software released into the public domain.",
    "unlicense-grant": "Anyone is free to copy, modify, publish, use, compile, sell, or distribute"
    " this software, either in source code form or as a compiled binary, for any purpose,"
    " commercial or non-commercial, and by any means.",
}
BSD_CLAUSES = ("bsd-grant", "bsd-source", "bsd-binary")
TEXT_RULES = (
    LicenceRule("Unlicense", "public-domain", ("unlicense-release", "unlicense-grant")),
    LicenceRule("MIT", "permissive", ("mit-grant", "mit-condition")),
    LicenceRule("ISC", "permissive", ("isc-grant",)),
    LicenceRule("BSD-2-Clause", "permissive", (*BSD_CLAUSES, "bsd-disclaimer"), gap=0),
    LicenceRule(
        "BSD-3-Clause", "permissive", (*BSD_CLAUSES, "bsd-no-endorsement"), gap=0
    ),
    LicenceRule("Apache-2.0", "permissive", ("apache-grant",)),
    LicenceRule(
        "Apache-2.0", "permissive", ("apache-title", "apache-edition", "apache-terms")
    ),
    LicenceRule("MPL-2.0", "copyleft", ("mpl-grant",)),
    LicenceRule("MPL-2.0", "copyleft", ("mpl-title", "definitions"), gap=0),
    LicenceRule("All-Rights-Reserved", "proprietary", ("rights-reserved",)),
)
PREFILTER_KEYWORDS = tuple(
    "under spdx rights permission redistribution unencumbered mozilla apache gnu".split()
)


def _build_default_catalogue() -> LicenceCatalogue:
    sentences = {name: [wording] for name, wording in TEXT_SENTENCES.items()}
    rules = list(TEXT_RULES)
    for licence, (category, *aliases) in LICENCES.items():
        notice_key = f"{licence.lower()}-notice"
        sentences[notice_key] = [
            f"Licensed under {name}." for name in (licence, *aliases)
        ]
        rules.append(LicenceRule(licence, category, (notice_key,)))
    for licence, (name, version, date) in GNU_HEADERS.items():
        grant_key = f"{licence.lower()}-grant"
        sentences[grant_key] = [GNU_GRANT.format(name=name, version=version)]
        rules.append(LicenceRule(licence, "copyleft", (grant_key, "gnu-no-warranty")))
        headings = f"GNU {name}", f"Version {version}, {date}"
        title_sentences = {
            line.lower().replace(",", "").replace(" ", "-"): [f"{line}."]
            for line in headings
        }
        sentences.update(title_sentences)
        rules.append(LicenceRule(licence, "copyleft", tuple(title_sentences), gap=0))
    return LicenceCatalogue(sentences, rules, PREFILTER_KEYWORDS)


DEFAULT_CATALOGUE = _build_default_catalogue()
