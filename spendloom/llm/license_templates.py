"""Declaration templates for common licences, labelled with their SPDX identifiers."""

from typing import NamedTuple

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
UNRECOGNISED = "NOASSERTION"

TEXT, TITLE, NAME = "text", "title", "name"


class Template(NamedTuple):
    """One way to declare a licence.

    Square brackets mark required phrases, which distinguish the wording from that of other licences. A ``TEXT`` is
    a notice or a full licence, a ``TITLE`` is the opening of a long licence, and a ``NAME`` matches only as a
    standalone clause, since prose can mention a licence without granting it.
    """

    license: str
    wording: str
    kind: str = TEXT


# The published wording of each licence, of its opening, or of its recommended notice.
_MIT_GRANT = """Permission is [hereby granted], free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or [sell copies] of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice [shall be included] in all copies or substantial portions of
the Software."""

_MIT_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose [with or without fee] is
hereby granted, provided that the above copyright notice and this permission notice [appear in all copies]. THE
SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_BSD = """[Redistribution and use] in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. Redistributions in binary form [must reproduce] the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
with the distribution. {} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY
EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS
FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY
DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT
OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY
WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_NO_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to
[endorse or promote] products derived from this software without specific prior written permission."""

_ADVERTISING = """All [advertising materials] mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by the copyright holder."""

_APACHE = """[Licensed under] the [Apache License, Version 2.0] (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

_GNU_GRANT = """This program is free software: you can [redistribute it] and/or modify it under the terms of the
[GNU {name} Public License] as published by the Free Software Foundation, either version [{version}] of the License,
or (at your option) any later version."""

_GNU_DISCLAIMER = """This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} Public License for
more details."""

_MOZILLA = """This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_UNLICENSE_GRANT = """This is free and [unencumbered software] released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
binary, for any purpose, commercial or non-commercial, and by any means."""

_UNLICENSE_DEDICATION = """In jurisdictions that recognize copyright laws, the author or authors of this software
dedicate any and all copyright interest in the software to the public domain. We make this dedication for the benefit
of the public at large and to the detriment of our heirs and successors. We intend this dedication to be an overt act
of relinquishment in perpetuity of all present and future rights to this software under copyright law."""

# Each GNU licence's name, version and date.
_GNU_LICENSES = {
    "AGPL-3.0": ("Affero General", "3", "19 November 2007"),
    "GPL-2.0": ("General", "2", "June 1991"),
    "GPL-3.0": ("General", "3", "29 June 2007"),
    "LGPL-2.1": ("Lesser General", "2.1", "February 1999"),
    "LGPL-3.0": ("Lesser General", "3", "29 June 2007"),
}

# The codes and names of the Creative Commons licences.
_CC_LICENSES = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}


def _build_name_templates(license: str, *names: str) -> list[Template]:
    """Build templates for each name and the SPDX identifier: in a grant, standalone, and after a heading."""
    names = (*names, f"[{license}]")
    standalone = [name for name in names if not name.strip("[]").isalpha()]
    return [
        *(Template(license, f"[Licensed under] {name}") for name in names),
        *(
            Template(license, wording, NAME)
            for wording in (*standalone, *(f"[License] {name}" for name in names))
        ),
    ]


def _texts(license: str, *wordings: str) -> list[Template]:
    return [Template(license, wording) for wording in wordings]


def _build_gnu_templates(
    license: str, name: str, version: str, date: str
) -> list[Template]:
    grant, disclaimer = (
        part.format(name=name, version=version)
        for part in (_GNU_GRANT, _GNU_DISCLAIMER)
    )
    full_name = f"GNU {name} Public License, Version {version}"
    return [
        Template(license, f"[{full_name}, {date}]", TITLE),
        *_texts(license, grant, f"{grant} {disclaimer}"),
        *_build_name_templates(license, f"the [{full_name}]", f"the [GNU {license}]"),
    ]


def _build_cc_templates(code: str, name: str) -> list[Template]:
    license = f"CC-{code}-4.0"
    full_name = f"[Creative Commons {name} 4.0] International"
    return [
        Template(
            license,
            f"{full_name} Public License\n[By exercising] the Licensed Rights",
            TITLE,
        ),
        Template(license, f"[CC {code}]", NAME),
        *_build_name_templates(license, full_name, f"{full_name} License"),
    ]


TEMPLATES = (
    Template("Apache-2.0", "[Apache License, Version 2.0, January 2004]", TITLE),
    *_texts("Apache-2.0", _APACHE),
    *_build_name_templates(
        "Apache-2.0", "the [Apache License, Version 2.0]", "the [Apache 2.0] License"
    ),
    *_texts("BSD-2-Clause", _BSD.format("")),
    *_build_name_templates(
        "BSD-2-Clause", "the [BSD 2-Clause] License", "the [2-Clause BSD] License"
    ),
    *_texts("BSD-3-Clause", _BSD.format(_NO_ENDORSEMENT)),
    *_build_name_templates(
        "BSD-3-Clause", "the [BSD 3-Clause] License", "the [3-Clause BSD] License"
    ),
    *_texts("BSD-4-Clause", _BSD.format(f"{_ADVERTISING} {_NO_ENDORSEMENT}")),
    *_build_name_templates(
        "BSD-4-Clause", "the [BSD 4-Clause] License", "the [4-Clause BSD] License"
    ),
    *(
        template
        for code, name in _CC_LICENSES.items()
        for template in _build_cc_templates(code, name)
    ),
    Template("CC0-1.0", "Creative Commons [Legal Code CC0 1.0 Universal]", TITLE),
    *_build_name_templates(
        "CC0-1.0",
        "[CC0 1.0] Universal",
        "the [CC0 1.0] Universal Public Domain Dedication",
    ),
    *(
        template
        for license, details in _GNU_LICENSES.items()
        for template in _build_gnu_templates(license, *details)
    ),
    *_texts("ISC", _ISC),
    *_build_name_templates("ISC", "the [ISC License]"),
    *_texts("MIT", _MIT_GRANT, f"{_MIT_GRANT} {_MIT_DISCLAIMER}"),
    *_build_name_templates("MIT", "the [MIT License]"),
    Template("MPL-2.0", "[Mozilla Public License Version 2.0\n1. Definitions]", TITLE),
    *_texts("MPL-2.0", _MOZILLA),
    *_build_name_templates("MPL-2.0", "the [Mozilla Public License, Version 2.0]"),
    *_texts(
        "Unlicense",
        _UNLICENSE_GRANT,
        f"{_UNLICENSE_GRANT} {_UNLICENSE_DEDICATION} {_MIT_DISCLAIMER}",
    ),
    *_build_name_templates("Unlicense"),
    Template(ALL_RIGHTS_RESERVED, "[All rights reserved.]"),
)
