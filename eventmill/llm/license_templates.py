"""Text templates for detecting common licenses and license notices."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A text variant of a license. A match must align all ``key_words``, listed rarest first.

    Keywords are optional for passages long enough to be identified by coverage alone.
    """

    license: str
    family: str
    text: str
    key_words: tuple[str, ...] = ()


# SPDX ID, family, and a mapping from each name used in notices to its distinguishing keywords.
LICENSE_NAMES = (
    ("MIT", "permissive", {"the MIT License": "mit license"}),
    ("ISC", "permissive", {"the ISC License": "isc license"}),
    (
        "Apache-2.0",
        "permissive",
        {
            "the Apache License, Version 2.0": "apache 2",
            "the Apache 2.0 License": "apache 2",
        },
    ),
    ("BSD-2-Clause", "permissive", {"the BSD 2-Clause License": "bsd 2"}),
    ("BSD-3-Clause", "permissive", {"the BSD 3-Clause License": "bsd 3"}),
    ("MPL-2.0", "copyleft", {"the Mozilla Public License, v. 2.0": "mozilla 2"}),
    ("EPL-2.0", "copyleft", {"the Eclipse Public License 2.0": "eclipse public 2"}),
    ("GPL-2.0", "copyleft", {"the GNU General Public License, version 2": "gnu 2"}),
    ("GPL-3.0", "copyleft", {"the GNU General Public License, version 3": "gnu 3"}),
    (
        "LGPL-2.1",
        "copyleft",
        {"the GNU Lesser General Public License, version 2.1": "lesser 2.1"},
    ),
    (
        "LGPL-3.0",
        "copyleft",
        {"the GNU Lesser General Public License, version 3": "lesser 3"},
    ),
    (
        "AGPL-3.0",
        "copyleft",
        {"the GNU Affero General Public License, version 3": "affero 3"},
    ),
    ("CC0-1.0", "public-domain", {"CC0 1.0 Universal": "cc0"}),
)
# Verbs used in notices such as "Released under the MIT License".
GRANT_VERBS = ("licensed", "released", "distributed", "available")

# Creative Commons conditions, and the license family of each valid combination.
CC_CONDITIONS = {"NC": "NonCommercial", "ND": "NoDerivatives", "SA": "ShareAlike"}
CC_VARIANTS = {
    (): "permissive",
    ("SA",): "copyleft",
    ("ND",): "no-derivatives",
    ("NC",): "noncommercial",
    ("NC", "SA"): "noncommercial",
    ("NC", "ND"): "noncommercial",
}
CC_VERSIONS = ("3.0", "4.0")

# Grant clauses of short licenses, plus the "All rights reserved" notice.
PASSAGES = (
    Template(
        "MIT",
        "permissive",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    ),
    Template(
        "ISC",
        "permissive",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    Template(
        "Unlicense",
        "public-domain",
        "This is free and unencumbered software released into the public domain.",
        ("unencumbered",),
    ),
    Template(
        "all-rights-reserved", "proprietary", "All rights reserved", ("reserved",)
    ),
)
# The two clauses shared by both BSD licenses, followed by the BSD-3-Clause non-endorsement clause.
BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification,
    are permitted provided that the following conditions are met: Redistributions of source code
    must retain the above copyright notice, this list of conditions and the following disclaimer.
    Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may
    be used to endorse or promote products derived from this software without specific prior
    written permission."""
# The recommended GNU file header, and each license's value for its {kind} placeholder.
GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the
    GNU {kind} General Public License as published by the Free Software Foundation, either version
    {version} of the License, or (at your option) any later version."""
GNU_KINDS = {"GPL-2.0": "", "GPL-3.0": "", "LGPL-2.1": "Lesser", "LGPL-3.0": "Lesser"}
GNU_KINDS |= {"AGPL-3.0": "Affero"}


def standard_templates() -> list[Template]:
    """Return the built-in templates for notices, SPDX tags, file headers and grant clauses."""
    templates = list(PASSAGES)
    for spdx_id, family, names in (*LICENSE_NAMES, *_creative_commons()):
        tag = f"SPDX-License-Identifier: {spdx_id}"
        templates.append(Template(spdx_id, family, tag, ("spdx", *spdx_id.split("-"))))
        templates += [
            Template(spdx_id, family, f"{verb} under {name}", tuple(key_words.split()))
            for name, key_words in names.items()
            for verb in GRANT_VERBS
        ]
    for spdx_id, kind in GNU_KINDS.items():
        version = spdx_id.partition("-")[2]
        header = GNU_HEADER.format(kind=kind, version=version)
        templates.append(
            Template(spdx_id, "copyleft", header, ("gnu", *kind.split(), version))
        )
    return [
        *templates,
        Template("BSD-2-Clause", "permissive", BSD_CONDITIONS),
        Template(
            "BSD-3-Clause",
            "permissive",
            f"{BSD_CONDITIONS} {BSD_ENDORSEMENT}",
            ("endorse",),
        ),
    ]


def _creative_commons() -> list[tuple[str, str, dict[str, str]]]:
    licenses = []
    for conditions, family in CC_VARIANTS.items():
        for version in CC_VERSIONS:
            short_parts = ["CC", "BY", *conditions, version]
            long_parts = [
                "Commons",
                "Attribution",
                *map(CC_CONDITIONS.get, conditions),
                version,
            ]
            names = {" ".join(short_parts): " ".join(short_parts)}
            names[f"a Creative {' '.join(long_parts)} License"] = " ".join(long_parts)
            licenses.append(("-".join(short_parts), family, names))
    return licenses
