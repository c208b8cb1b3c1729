"""Seed table of licence texts by SPDX identifier: short licences, file headers and notices."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.workspace import create_small_dataframe

# The public texts of short licences and the standard file headers of long ones.
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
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

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted"""
_ISC_CONDITION = """provided that the above copyright notice and this permission notice appear in
all copies."""
_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO
EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its
contributors may be used to endorse or promote products derived from this software without specific
prior written permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS
OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY
OF SUCH DAMAGE."""

_ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event
will the authors be held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the
original software. If you use this software in a product, an acknowledgment in the product
documentation would be appreciated but is not required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being
the original software.

3. This notice may not be removed or altered from any source distribution."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""
_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""
_GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify it under the
terms of the {name} as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version."""

FULL_TEXTS = {
    "MIT": MIT,
    "ISC": f"{_ISC_GRANT}, {_ISC_CONDITION}\n\n{_ISC_DISCLAIMER}",
    "0BSD": f"{_ISC_GRANT}.\n\n{_ISC_DISCLAIMER}",
    "BSD-2-Clause": f"{_BSD_GRANT}\n\n{_BSD_DISCLAIMER}",
    "BSD-3-Clause": f"{_BSD_GRANT}\n\n{_BSD_THIRD_CLAUSE}\n\n{_BSD_DISCLAIMER}",
    "Zlib": _ZLIB,
}
# Each entry is (SPDX identifier prefix, full name, versions).
_VERSIONED_LICENSES = (
    ("Apache", "Apache License", ("2.0",)),
    ("MPL", "Mozilla Public License", ("2.0",)),
    ("GPL", "GNU General Public License", ("2.0", "3.0")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
    ("AGPL", "GNU Affero General Public License", ("3.0",)),
)
_CREATIVE_COMMONS_TERMS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
# Opening phrases of one-sentence licence notices.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
    "This project is licensed under",
)


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in ``(license, text)`` table.

    Union it with :func:`read_license_texts` to include the full texts of long licences.
    """
    records = (
        {"license": name, "text": text} for name, text in _iter_license_notices()
    )
    return create_small_dataframe(spark, records, "license string, text string")


def read_license_texts(spark: SparkSession, directory: str) -> DataFrame:
    """Read ``(license, text)`` rows from ``<license>.txt`` files, as published in the SPDX list."""
    files_df = spark.read.text(directory, wholetext=True, pathGlobFilter="*.txt")
    # Spark URL-encodes file names but leaves "+" as is; escape it so it isn't decoded as a space.
    name = F.url_decode(F.regexp_replace("_metadata.file_name", r"\+", "%2B"))
    return files_df.select(F.regexp_replace(name, r"\.txt$", ""), "value").toDF(
        "license", "text"
    )


def _iter_license_notices() -> Iterator[tuple[str, str]]:
    yield "LicenseRef-All-Rights-Reserved", "All rights reserved."
    yield "Apache-2.0", _APACHE_HEADER
    yield "Apache-2.0", _APACHE_HEADER.partition("\n\n")[0]
    yield "MPL-2.0", _MOZILLA_HEADER
    for name, text in FULL_TEXTS.items():
        for title in (
            "",
            f"{name} License",
            f"The {name} License",
            f"The {name} License ({name})",
        ):
            yield name, f"{title}\n\n{text}"
    for id_prefix, name, versions in _VERSIONED_LICENSES:
        if name.startswith("GNU"):
            for version, work in product(versions, ("program", "library")):
                short_version = version.removesuffix(".0")
                header = _GNU_HEADER.format(work=work, name=name, version=short_version)
                yield f"{id_prefix}-{version}-or-later", header
    for spdx_id, names in _iter_license_names():
        yield spdx_id, f"SPDX-License-Identifier: {spdx_id}"
        for prefix, name in product(
            _NOTICE_PREFIXES, (spdx_id, f"the {spdx_id} License", *names)
        ):
            yield spdx_id, f"{prefix} {name}."


def _iter_license_names() -> Iterator[tuple[str, list[str]]]:
    """Yield each SPDX identifier with the long-form licence names used in notices."""
    yield from ((spdx_id, []) for spdx_id in (*FULL_TEXTS, "CC0-1.0"))
    for terms, version in product(_CREATIVE_COMMONS_TERMS, ("3.0", "4.0")):
        yield f"CC-{terms}-{version}", []
    for id_prefix, name, versions in _VERSIONED_LICENSES:
        for version in versions:
            numbers = dict.fromkeys((version, version.removesuffix(".0")))
            variants = product((", version ", " v", " "), numbers)
            yield f"{id_prefix}-{version}", [
                f"the {name}{sep}{number}" for sep, number in variants
            ]
