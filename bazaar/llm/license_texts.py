"""Texts by which licences are known: full texts, file headers, and notices that name one.

The folder license_terms has the terms of the longer licences, without titles and
appendices, which not every copy has.  It has no terms of AGPL-3.0, CC-BY-4.0,
CC-BY-NC-4.0 and CC-BY-ND-4.0; these are known by notices, AGPL-3.0 by its header too.
"""

from __future__ import annotations

import re
from importlib.resources import files

#: Names that notices use, by licence.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0"],
    "MIT": ["MIT License", "MIT"],
    "ISC": ["ISC License", "ISC"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License", "BSD-2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "BSD-3-Clause"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "MPL-2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License v2.0", "GNU GPL v2", "GPL-2.0"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License v3.0", "GNU GPL v3", "GPL-3.0"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU LGPL v3", "LGPL-3.0"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU AGPL v3", "AGPL-3.0"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "CC0-1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
}

#: Notices, with and without "the" before the name.
NOTICES = [
    "{}", "SPDX-License-Identifier: {}", "License: {}", "Licensed under {}.", "Released under {}.",
    "Distributed under {}.", "This work is licensed under {}.", "This project is licensed under {}.",
    "This software is released under {}.",
]

FULL_TEXTS = {
    "MIT": """\
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
""",
    "ISC": """\
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
""",
    "Apache-2.0": """\
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
""",
}


#: What the headers of source files say under these licences.
HEADERS = {
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
                "MPL was not distributed with this file, You can obtain one at"],
} | {
    license: [f"you can redistribute it and/or modify it under the terms of the GNU {name} {version}" for version in (
        f"as published by the Free Software Foundation, either version {number} of the License",
        f"version {number} as published by the Free Software Foundation",
        f", version {number}, as published by the Free Software Foundation")]
    for license, name, number in [
        ("GPL-2.0", "General Public License", 2), ("GPL-3.0", "General Public License", 3),
        ("LGPL-3.0", "Lesser General Public License", 3), ("AGPL-3.0", "Affero General Public License", 3)]
}


def terms() -> list[tuple[str, str]]:
    """(license, text) of the data files; the conditions of BSD licences also without numbers."""
    found = [(file.name.removesuffix(".txt"), file.read_text(encoding="utf-8"))
             for file in files("bazaar.llm").joinpath("license_terms").iterdir() if file.name.endswith(".txt")]
    return found + [(license, re.sub(r"(?m)^ *[0-9]\. ", "", text)) for license, text in found if "BSD" in license]


def known_texts() -> list[tuple[str, str]]:
    """(license, text) of every text above and in the data files.

    A name of one word is no notice by itself: MIT is also a university, and a German word.
    """
    notices = [(license, notice.format(article + name)) for license, names in NAMES.items()
               for name in names for notice in NOTICES for article in ("", "the ")
               if notice != "{}" or not name.isalpha()]
    headers = [(license, text) for license, texts in HEADERS.items() for text in texts]
    return notices + headers + list(FULL_TEXTS.items()) + terms()
