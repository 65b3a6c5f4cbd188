"""Text templates for detecting common licenses by their notices, names and excerpts."""

from dataclasses import dataclass

PROPRIETARY_CATEGORY = "proprietary"


@dataclass(frozen=True)
class LicenseTemplate:
    """A text that identifies a `license`. `category` classifies its terms, e.g. copyleft."""

    license: str
    category: str
    text: str


# Maps an SPDX identifier or license family to its category, then common notices and excerpts.
_LICENSE_TEXTS = {
    "MIT": (
        "permissive",
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    "Apache-2.0": (
        "permissive",
        "Apache License, Version 2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the "
        'License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, '
        "either express or implied.",
        "Subject to the terms and conditions of this License, each Contributor hereby grants to "
        "You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright "
        "license to reproduce, prepare Derivative Works of, publicly display, publicly perform, "
        "sublicense, and distribute the Work and such Derivative Works in Source or Object form.",
    ),
    "BSD": (
        "permissive",
        "under the BSD License",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met: Redistributions of source code "
        "must retain the above copyright notice, this list of conditions and the following "
        "disclaimer.",
        'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY '
        "EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF "
        "MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL "
        "THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
        "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES",
    ),
    "ISC": (
        "permissive",
        "under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    "GPL": (
        "copyleft",
        "under the terms of the GNU General Public License",
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; "
        "without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. "
        "See the GNU General Public License for more details.",
    ),
    "GPL-2.0": ("copyleft", "GNU General Public License, version 2"),
    "GPL-3.0": ("copyleft", "GNU General Public License, version 3"),
    "LGPL": ("copyleft", "GNU Lesser General Public License"),
    "AGPL": ("copyleft", "GNU Affero General Public License"),
    "GFDL": (
        "copyleft",
        "Permission is granted to copy, distribute and/or modify this document under the terms of "
        "the GNU Free Documentation License",
    ),
    "EPL": (
        "copyleft",
        "This program and the accompanying materials are made available under the terms of the "
        "Eclipse Public License",
    ),
    "BSL-1.0": (
        "permissive",
        "Distributed under the Boost Software License, Version 1.0.",
    ),
    "Zlib": (
        "permissive",
        "Permission is granted to anyone to use this software for any purpose, including "
        "commercial applications, and to alter it and redistribute it freely, subject to the "
        "following restrictions: 1. The origin of this software must not be misrepresented; you "
        "must not claim that you wrote the original software.",
    ),
    "MPL-2.0": (
        "copyleft",
        "Mozilla Public License, version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "Unlicense": (
        "public domain",
        "This is free and unencumbered software released into the public domain.",
    ),
    "CC0-1.0": ("public domain", "CC0 1.0"),
}

# GNU license abbreviations commonly used in prose.
_ABBREVIATIONS = {
    "GPLv2": "GPL-2.0",
    "GPLv3": "GPL-3.0",
    "LGPLv3": "LGPL",
    "AGPLv3": "AGPL",
}

# Creative Commons licenses as (short name, long name, category).
_CREATIVE_COMMONS = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "no derivatives"),
    ("BY-NC", "Attribution-NonCommercial", "non-commercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "non-commercial"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "non-commercial"),
)
_CREATIVE_COMMONS_VERSIONS = ("2.0", "3.0", "4.0")


def _creative_commons_variants(
    short_name: str, long_name: str, version: str
) -> tuple[str, ...]:
    name = (
        long_name
        if version == "4.0"
        else long_name.replace("NoDerivatives", "NoDerivs")
    )
    full_name = f"Creative Commons {name}"
    return (
        f"CC {short_name} {version}",
        f"{full_name} {version}",
        f"{full_name} License {version}",
    )


TEMPLATES = (
    LicenseTemplate("All rights reserved", PROPRIETARY_CATEGORY, "All rights reserved"),
    *(
        LicenseTemplate(name, category, text)
        for name, (category, *texts) in _LICENSE_TEXTS.items()
        for text in (*texts, f"SPDX-License-Identifier: {name}")
    ),
    *(
        LicenseTemplate(name, "copyleft", f"{prefix} {short_name}")
        for short_name, name in _ABBREVIATIONS.items()
        for prefix in ("licensed under", "released under", "under the")
    ),
    *(
        LicenseTemplate(f"CC-{short_name}-{version}", category, text)
        for short_name, long_name, category in _CREATIVE_COMMONS
        for version in _CREATIVE_COMMONS_VERSIONS
        for text in _creative_commons_variants(short_name, long_name, version)
    ),
)
