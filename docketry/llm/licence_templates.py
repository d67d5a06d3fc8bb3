"""Default templates for licence scanning: short notices, file headers and the full text of short licences."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A reference text for a ``licence`` (its SPDX identifier, if any), with the licence category in ``terms``."""

    licence: str
    terms: str
    text: str


# Licence categories in ascending precedence: any licence outranks "all rights reserved", and stricter ones rank higher.
TERMS = (
    "proprietary",
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
)

# Maps each licence to its category, followed by the aliases used in notices.
_NAMES = {
    "CC0-1.0": ("public_domain", "CC0 1.0", "Creative Commons Zero"),
    "Unlicense": ("public_domain", "Unlicense"),
    "MIT": ("permissive", "MIT License"),
    "ISC": ("permissive", "ISC License"),
    "BSD-2-Clause": ("permissive", "BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("permissive", "BSD 3-Clause License", "New BSD License"),
    "Apache-2.0": (
        "permissive",
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "MPL-2.0": ("copyleft", "Mozilla Public License, version 2.0", "MPL 2.0"),
    "GPL-2.0": (
        "copyleft",
        "GNU General Public License, version 2",
        "GNU GPL v2",
        "GPLv2",
    ),
    "GPL-3.0": (
        "copyleft",
        "GNU General Public License, version 3",
        "GNU GPL v3",
        "GPLv3",
    ),
    "LGPL-2.1": ("copyleft", "GNU Lesser General Public License, version 2.1"),
    "LGPL-3.0": ("copyleft", "GNU Lesser General Public License, version 3", "LGPLv3"),
    "AGPL-3.0": ("copyleft", "GNU Affero General Public License, version 3", "AGPLv3"),
} | {
    f"CC-{code}-{version}": (
        terms,
        f"CC {code} {version}",
        f"Creative Commons {name} {version}",
    )
    for code, name, terms in (
        ("BY", "Attribution", "permissive"),
        ("BY-SA", "Attribution-ShareAlike", "copyleft"),
        ("BY-ND", "Attribution-NoDerivatives", "no_derivatives"),
        ("BY-NC", "Attribution-NonCommercial", "non_commercial"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "non_commercial"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "non_commercial"),
    )
    for version in ("3.0", "4.0")
}

# Phrases that precede the licence name in a notice.
_NOTICE_PREFIXES = [
    f"{verb} under {article}"
    for verb in ("licensed", "released", "distributed", "available")
    for article in ("", "the", "a", "the terms of the")
]

# Standard texts of short licences and the recommended file headers for longer ones.
_NO_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

_MIT = f"""Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
{_NO_WARRANTY}"""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}
General Public License as published by the Free Software Foundation, either version {} of the License, or (at your
option) any later version."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_LICENCE_TEXTS = {
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "MIT": _MIT,
    "ISC": _ISC,
    "BSD-2-Clause": _BSD.format(""),
    "BSD-3-Clause": _BSD.format(_NO_ENDORSEMENT),
    "Apache-2.0": _APACHE_HEADER,
    "MPL-2.0": _MPL_HEADER,
    "GPL-2.0": _GNU_HEADER.format("", "2"),
    "GPL-3.0": _GNU_HEADER.format("", "3"),
    "LGPL-2.1": _GNU_HEADER.format("Lesser", "2.1"),
    "LGPL-3.0": _GNU_HEADER.format("Lesser", "3"),
    "AGPL-3.0": _GNU_HEADER.format("Affero", "3"),
}

TEMPLATES = (
    *(
        Template(licence, _NAMES[licence][0], text)
        for licence, text in _LICENCE_TEXTS.items()
    ),
    *(
        Template(licence, terms, f"SPDX-License-Identifier: {licence}")
        for licence, (terms, *_) in _NAMES.items()
    ),
    *(
        Template(licence, terms, f"{prefix} {alias}")
        for licence, (terms, *aliases) in _NAMES.items()
        for alias in aliases
        for prefix in _NOTICE_PREFIXES
    ),
    Template("All-Rights-Reserved", "proprietary", "All rights reserved."),
)
