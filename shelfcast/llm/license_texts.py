"""Text templates for detecting common licences, labelled with their SPDX identifiers."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A licence's text or notice.

    Attributes:
        key_phrases: Phrases that distinguish it from similar licences. A match must contain each one contiguously,
            and not just as a prefix of a longer name or version number.
        needs_grant: Whether the first key phrase is a licence name that could be a passing mention. If so, it
            matches only after ``under`` or a label such as ``License:``.
    """

    license_id: str
    text: str
    key_phrases: tuple[str, ...] = ()
    needs_grant: bool = False


# The published texts and standard notices, without their copyright lines.
MIT = """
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
"""
ISC_OPENING = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
"""
ISC = ISC_OPENING + """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
BSD_TWO_CLAUSES = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
APACHE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.
"""
GNU = """
This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by
the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
"""
MOZILLA = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
UNLICENSE_OPENING = """
This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use,
compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose,
commercial or non-commercial, and by any means.
"""
UNLICENSE = UNLICENSE_OPENING + """
In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any and all copyright
interest in the software to the public domain. We make this dedication for the benefit of the public at large and to
the detriment of our heirs and successors. We intend this dedication to be an overt act of relinquishment in perpetuity
of all present and future rights to this software under copyright law.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE
LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
For more information, please refer to https://unlicense.org/
"""

# GNU licences as (family, name, version), and the full names of the Creative Commons conditions.
_GNU_LICENSES = (
    ("GPL", "GNU General Public License", "2"),
    ("GPL", "GNU General Public License", "3"),
    ("LGPL", "GNU Lesser General Public License", "2.1"),
    ("LGPL", "GNU Lesser General Public License", "3"),
    ("AGPL", "GNU Affero General Public License", "3"),
)
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}


def _statement_templates(
    license_id: str, name_format: str, *names: str
) -> list[LicenseTemplate]:
    """Build one-line grant templates by substituting each of ``names`` into ``name_format``."""
    return [
        LicenseTemplate(
            license_id,
            f"{verb} under {name_format.format(name)}",
            (name,),
            needs_grant=True,
        )
        for name in names
        for verb in ("Licensed", "Released")
    ]


def default_templates() -> list[LicenseTemplate]:
    """Return templates for common licences: full texts, standard notices, one-line statements, labels and SPDX tags."""
    templates = [
        LicenseTemplate("MIT", MIT),
        LicenseTemplate("ISC", ISC, ("notice",)),
        LicenseTemplate("BSD-2-Clause", BSD_TWO_CLAUSES + BSD_DISCLAIMER, ("binary",)),
        LicenseTemplate(
            "BSD-3-Clause",
            BSD_TWO_CLAUSES + BSD_THIRD_CLAUSE + BSD_DISCLAIMER,
            ("endorse",),
        ),
        LicenseTemplate("Apache-2.0", APACHE, ("Apache",)),
        LicenseTemplate("MPL-2.0", MOZILLA, ("Mozilla",)),
        LicenseTemplate("Unlicense", UNLICENSE),
        *_statement_templates("MIT", "the {}", "MIT License"),
        *_statement_templates("ISC", "the {}", "ISC License"),
        *_statement_templates("BSD-2-Clause", "the {} License", "BSD 2-Clause"),
        *_statement_templates("BSD-3-Clause", "the {} License", "BSD 3-Clause"),
        *_statement_templates(
            "Apache-2.0",
            "the {}",
            "Apache License, Version 2.0",
            "Apache License 2.0",
            "Apache 2.0",
        ),
        *_statement_templates(
            "MPL-2.0",
            "the {}",
            "Mozilla Public License, Version 2.0",
            "Mozilla Public License 2.0",
        ),
        *_statement_templates("CC0-1.0", "{}", "CC0 1.0"),
    ]
    for family, name, version in _GNU_LICENSES:
        license_id = f"{family}-{float(version)}"
        notice = GNU.format(name=name, version=version)
        templates.append(
            LicenseTemplate(license_id, notice, (name, f"version {version}"))
        )
        for variant in sorted({version, str(float(version))}):
            templates += _statement_templates(
                license_id, "the {}", f"{name}, version {variant}", f"{name} v{variant}"
            )
    for name in sorted({template.license_id for template in templates}):
        templates.append(
            LicenseTemplate(name, f"License: {name}", (name,), needs_grant=True)
        )
    for conditions in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
        full_name = "-".join(
            _CC_CONDITIONS[condition] for condition in conditions.split("-")
        )
        for version in ("3.0", "4.0"):
            names = (
                f"CC {conditions} {version}",
                f"Creative Commons {full_name} {version}",
            )
            templates += _statement_templates(
                f"CC-{conditions}-{version}", "{}", *names
            )
    tags = {template.license_id for template in templates}
    tags |= {
        f"{tag}-{suffix}"
        for tag in tags
        if "GPL" in tag
        for suffix in ("only", "or-later")
    }
    for tag in sorted(tags):
        templates.append(
            LicenseTemplate(
                tag,
                f"SPDX-License-Identifier: {tag}",
                (f"SPDX-License-Identifier: {tag}",),
            )
        )
    # Opening sections get their own identifiers so that an excerpt is not reported as the full licence.
    templates += [
        LicenseTemplate("LicenseRef-ISC-Opening", ISC_OPENING),
        LicenseTemplate("LicenseRef-BSD-2-Clause-Opening", BSD_TWO_CLAUSES),
        LicenseTemplate(
            "LicenseRef-BSD-3-Clause-Opening",
            BSD_TWO_CLAUSES + BSD_THIRD_CLAUSE,
            ("endorse",),
        ),
        LicenseTemplate("LicenseRef-Unlicense-Opening", UNLICENSE_OPENING),
    ]
    reserved_notice = "All rights reserved"
    return [
        *templates,
        LicenseTemplate(
            "LicenseRef-All-Rights-Reserved", reserved_notice, (reserved_notice,)
        ),
    ]
