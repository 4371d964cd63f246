"""License templates: common one-line notices, standard file headers and short license texts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, inline, lit, regexp_replace, split

# Common phrasings of a one-line license notice.
_NOTICE_TEMPLATES = (
    "Licensed under {}",
    "Released under {}",
    "Distributed under {}",
    "Available under {}",
    "Distributed under the terms of {}",
    "This work is licensed under {}",
    "This project is licensed under {}",
    "This file is licensed under {}",
)
# Common license names by SPDX identifier.
_LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "Apache-2.0": [
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "the Apache 2.0 License",
    ],
    "MPL-2.0": [
        "the Mozilla Public License, Version 2.0",
        "the Mozilla Public License 2.0",
    ],
    "CC0-1.0": ["CC0 1.0"],
}
_GNU_LICENSES = {
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Published text of standard headers and short licenses, without their copyright lines.
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}
as published by the Free Software Foundation, either version {} of the License, or (at your option) any later
version."""
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""
_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at"""
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""
_MIT_TERMS = """The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution."""
_BSD_THIRD_CONDITION = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""


def get_common_license_texts() -> list[tuple[str, str]]:
    """Return `(license identifier, text)` pairs for the common phrasings of each license."""
    names = dict(_LICENSE_NAMES)
    for license_id, (title, version) in _GNU_LICENSES.items():
        short_name = license_id.partition("-")[0]
        names[license_id] = [
            f"the GNU {title}, version {version}",
            f"the GNU {title} v{version}",
            f"{short_name}v{version}",
        ]
    for code, title in _CREATIVE_COMMONS.items():
        for version, scope in (("3.0", "Unported"), ("4.0", "International")):
            full_name = f"a Creative Commons {title} {version} {scope} License"
            names[f"CC-{code}-{version}"] = [f"CC {code} {version}", full_name]
    return [
        *(
            (key, notice.format(name))
            for key in names
            for name in names[key]
            for notice in _NOTICE_TEMPLATES
        ),
        *((key, f"SPDX-License-Identifier: {key}") for key in names),
        *((key, _GNU_HEADER.format(*_GNU_LICENSES[key])) for key in _GNU_LICENSES),
        ("Apache-2.0", _APACHE_HEADER),
        ("MPL-2.0", _MPL_HEADER),
        ("MIT", _MIT_GRANT),
        ("MIT", f"{_MIT_GRANT} {_MIT_TERMS}"),
        ("ISC", _ISC_GRANT),
        ("BSD-2-Clause", f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
        ("BSD-3-Clause", f"{_BSD_CONDITIONS} {_BSD_THIRD_CONDITION} {_BSD_DISCLAIMER}"),
        ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    ]


def build_common_templates(spark: SparkSession) -> DataFrame:
    """Build a DataFrame of `license` and `text` from `get_common_license_texts`."""
    licenses, texts = (
        split(lit("|".join(values)), r"\|")
        for values in zip(*get_common_license_texts())
    )
    return spark.range(0, 1, 1, 1).select(
        inline(arrays_zip(licenses.alias("license"), texts.alias("text")))
    )


def read_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of `<license>.txt` files, such as the SPDX license list, into `license` and `text` columns."""
    files = spark.read.text(folder, wholetext=True, pathGlobFilter="*.txt")
    license_id = regexp_replace("_metadata.file_name", r"\.txt$", "")
    return files.select(license_id.alias("license"), col("value").alias("text"))
