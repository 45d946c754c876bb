"""Default templates for license detection."""

from typing import NamedTuple


class Template(NamedTuple):
    """One text variant of a license. A license may have multiple templates."""

    license: str
    text: str


# Maps SPDX identifiers to the license names used in one-line notices.
_LICENSE_NAMES = {
    "AGPL-3.0": ("the GNU Affero General Public License, version 3", "the GNU AGPL v3"),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache 2.0 License"),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "CC-BY-4.0": (
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-NC-SA-4.0": (
        "CC BY-NC-SA 4.0",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "GPL-2.0": ("the GNU General Public License, version 2", "the GNU GPL v2"),
    "GPL-3.0": ("the GNU General Public License, version 3", "the GNU GPL v3"),
    "ISC": ("the ISC License",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3", "the GNU LGPL v3"),
    "MIT": ("the MIT License",),
    "MPL-2.0": ("the Mozilla Public License, version 2.0",),
}

# Phrases that precede the license name in one-line notices.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Distributed under the terms of",
    "This work is licensed under",
    "This project is licensed under",
)

# Standard license texts and file headers, as published by the license stewards.
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms
of the GNU {kind} Public License as published by the Free Software Foundation, either version
{version} of the License, or (at your option) any later version."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

_LICENSE_TEXTS = {
    "AGPL-3.0": _GNU.format(kind="Affero General", version=3),
    "Apache-2.0": _APACHE,
    "GPL-2.0": _GNU.format(kind="General", version=2),
    "GPL-3.0": _GNU.format(kind="General", version=3),
    "ISC": _ISC,
    "LGPL-3.0": _GNU.format(kind="Lesser General", version=3),
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "MIT": _MIT,
    "MPL-2.0": _MOZILLA,
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}


def standard_templates() -> list[Template]:
    """Return templates for each license's text, its first paragraph and its one-line notices."""
    full_texts = {
        Template(license_id, text) for license_id, text in _LICENSE_TEXTS.items()
    }
    first_paragraphs = {
        Template(license_id, text.split("\n\n")[0])
        for license_id, text in _LICENSE_TEXTS.items()
    }
    notices = {
        Template(license_id, f"{prefix} {name}")
        for license_id, names in _LICENSE_NAMES.items()
        for name in names
        for prefix in _NOTICE_PREFIXES
    }
    return sorted(full_texts | first_paragraphs | notices)
