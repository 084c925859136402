"""Default templates for the license scanner."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license text to match. A match must include all `key_words`, which distinguish versions."""

    license: str
    name: str
    text: str
    key_words: str = ""


# Standard texts and notices of common licenses, labelled with their SPDX identifiers.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_MIT_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR
PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY
CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING
FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT
SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

_GNU = """is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at"""

_UNLICENSE = "This is free and unencumbered software released into the public domain."

_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _make_mention_template(license_id: str, text: str) -> Template:
    """Build a template for a short license mention in which every word is required."""
    return Template(license_id, "mention", text, key_words=text)


TEMPLATES = (
    Template("MIT", "text", f"{_MIT} {_MIT_DISCLAIMER}"),
    Template("MIT", "excerpt", _MIT),
    _make_mention_template("MIT", "the MIT License"),
    Template("ISC", "text", f"{_ISC} {_ISC_DISCLAIMER}", "granted appear"),
    Template("ISC", "excerpt", _ISC),
    _make_mention_template("ISC", "the ISC License"),
    Template("Apache-2.0", "notice", _APACHE, "Apache"),
    _make_mention_template("Apache-2.0", "Apache License, Version 2.0"),
    _make_mention_template("Apache-2.0", "Apache License 2.0"),
    Template("BSD-2-Clause", "text", f"{_BSD} {_BSD_DISCLAIMER}", "retain reproduce"),
    Template("BSD-2-Clause", "excerpt", _BSD),
    Template(
        "BSD-3-Clause",
        "text",
        f"{_BSD} {_BSD_THIRD_CLAUSE} {_BSD_DISCLAIMER}",
        "endorse promote",
    ),
    Template(
        "BSD-3-Clause", "excerpt", f"{_BSD} {_BSD_THIRD_CLAUSE}", "endorse promote"
    ),
    _make_mention_template("BSD-2-Clause", "BSD 2-Clause"),
    _make_mention_template("BSD-3-Clause", "BSD 3-Clause"),
    Template("MPL-2.0", "notice", _MOZILLA, "Mozilla 2"),
    _make_mention_template("MPL-2.0", "Mozilla Public License 2.0"),
    Template("Unlicense", "notice", _UNLICENSE, "unencumbered"),
    _make_mention_template("CC0-1.0", "CC0 1.0"),
    _make_mention_template("All-Rights-Reserved", "All rights reserved"),
    *(
        template
        for license_id, (name, version) in _GNU_LICENSES.items()
        for template in (
            Template(
                license_id,
                "notice",
                _GNU.format(name=name, version=version),
                f"{name} {version}",
            ),
            _make_mention_template(license_id, f"{name}, version {version}"),
            _make_mention_template(license_id, f"{name} v{version}"),
        )
    ),
    *(
        _make_mention_template(f"CC-{code}-{version}", text)
        for code, name in _CREATIVE_COMMONS.items()
        for version in ("3.0", "4.0")
        for text in (f"CC {code} {version}", f"Creative Commons {name} {version}")
    ),
    *(
        _make_mention_template(license_id, f"SPDX-License-Identifier: {license_id}")
        for license_id in ("MIT", "ISC", "Apache-2.0", "MPL-2.0", *_GNU_LICENSES)
    ),
)
