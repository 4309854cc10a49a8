"""Templates for detecting common licenses: short notices, file headers and full texts."""

import re
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One text variant of a license, keyed by its SPDX identifier.

    `naming` lists the required phrases that distinguish it from other licenses. Regardless of its
    similarity score, a match must contain every bigram of those phrases that also occurs in `text`.
    """

    license: str
    text: str
    naming: tuple[str, ...] = ()


# Common names for each license, with required phrases in brackets.
_CREATIVE_COMMONS = "a Creative Commons [Attribution{} 4.0] International License"
_LICENSE_NAMES = {
    "AGPL-3.0": (
        "the GNU [Affero General] Public License, [version 3]",
        "[the AGPLv3]",
    ),
    "Apache-2.0": ("the [Apache License], Version [2.0]", "the [Apache 2.0] License"),
    "BSD-2-Clause": ("the [BSD 2]-Clause License",),
    "BSD-3-Clause": ("the [BSD 3]-Clause License",),
    "CC-BY-4.0": ("CC [BY 4.0]", _CREATIVE_COMMONS.format("")),
    "CC-BY-NC-4.0": ("CC [BY-NC 4.0]", _CREATIVE_COMMONS.format("-NonCommercial")),
    "CC-BY-NC-SA-4.0": (
        "CC [BY-NC-SA 4.0]",
        _CREATIVE_COMMONS.format("-NonCommercial-ShareAlike"),
    ),
    "CC-BY-NC-ND-4.0": (
        "CC [BY-NC-ND 4.0]",
        _CREATIVE_COMMONS.format("-NonCommercial-NoDerivatives"),
    ),
    "CC-BY-ND-4.0": ("CC [BY-ND 4.0]", _CREATIVE_COMMONS.format("-NoDerivatives")),
    "CC-BY-SA-4.0": ("CC [BY-SA 4.0]", _CREATIVE_COMMONS.format("-ShareAlike")),
    "CC0-1.0": ("[CC0 1.0] Universal",),
    "GPL-2.0": ("the [GNU General] Public License, [version 2]", "[the GPLv2]"),
    "GPL-3.0": ("the [GNU General] Public License, [version 3]", "[the GPLv3]"),
    "ISC": ("the [ISC License]",),
    "LGPL-2.1": ("the GNU [Lesser General] Public License, [version 2.1]",),
    "LGPL-3.0": ("the GNU [Lesser General] Public License, [version 3]",),
    "MIT": ("the [MIT License]",),
    "MPL-2.0": ("the [Mozilla Public] License, version [2.0]",),
}

# Notice sentences with a placeholder for the license name.
_NOTICES = (
    "Licensed under {}",
    "Released under {}",
    "This work is licensed under {}",
    "Distributed under the terms of {}",
)

# Standard license texts and file headers, as published by their authors.
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.{}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_APACHE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""
_GNU = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{0} Public License as published by the Free Software Foundation, either version {1} of the License,
or (at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0}
Public License for more details.
"""
_MPL = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
LICENSE_TEXTS = {
    "AGPL-3.0": _GNU.format("Affero General", "3"),
    "Apache-2.0": _APACHE,
    "BSD-2-Clause": _BSD.format(""),
    "BSD-3-Clause": _BSD.format(_BSD_THIRD_CLAUSE),
    "GPL-2.0": _GNU.format("General", "2"),
    "GPL-3.0": _GNU.format("General", "3"),
    "ISC": _ISC,
    "LGPL-2.1": _GNU.format("Lesser General", "2.1"),
    "LGPL-3.0": _GNU.format("Lesser General", "3"),
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "MIT": _MIT,
    "MPL-2.0": _MPL,
}


def standard_templates() -> list[LicenseTemplate]:
    """Build templates for all notice/name pairs, SPDX tags, full texts and opening paragraphs."""

    def extract_required_phrases(name: str) -> tuple[str, ...]:
        return tuple(re.findall(r"\[(.*?)]", name))

    variants = [
        *(
            (
                spdx_id,
                notice.format(re.sub(r"[][]", "", name)),
                extract_required_phrases(name),
            )
            for spdx_id, names in _LICENSE_NAMES.items()
            for name in names
            for notice in _NOTICES
        ),
        *(
            (
                spdx_id,
                f"SPDX-License-Identifier: {spdx_id}",
                (f"Identifier: {spdx_id}",),
            )
            for spdx_id in _LICENSE_NAMES
        ),
        *(
            (
                spdx_id,
                template_text,
                extract_required_phrases(_LICENSE_NAMES.get(spdx_id, [""])[0]),
            )
            for spdx_id, text in LICENSE_TEXTS.items()
            for template_text in (text, text.partition("\n\n")[0])
        ),
    ]
    return [LicenseTemplate(*variant) for variant in dict.fromkeys(variants)]
