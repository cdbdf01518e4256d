"""Reference licenses for `licenses.scan_licenses`, keyed by SPDX identifier."""

from collections.abc import Iterator
from importlib.resources import files
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace

from starledger.llm.licenses import license_digests
from starledger.operators.skew import repartition_for_parallelism
from starledger.sources.filesystem import literal_path

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# A one-line notice combines one phrase from each of these lists, followed by a license name.
_SUBJECTS = [
    "",
    "This work is",
    "This file is",
    "This software is",
    "This project is",
    "Text is",
]
_VERBS = ["licensed under", "released under", "distributed under", "available under"]
_ARTICLES = ["", "the", "the terms of the"]

# Title templates for license files: {0} is the license name and {1} its SPDX identifier.
_TITLES = [
    "{0}",
    "{0} License",
    "The {0} License",
    "{0} License ({1})",
    "The {0} License ({1})",
]

_UNVERSIONED_NAMES = {
    "BSD-2-Clause": ["2-Clause BSD", "Simplified BSD"],
    "BSD-3-Clause": ["3-Clause BSD", "New BSD"],
    "ISC": [],
    "MIT": ["Expat"],
    "Unlicense": [],
    "Zlib": [],
}
_CC_VERSIONS = ["2.0", "3.0", "4.0"]
# Maps an SPDX identifier without its version suffix to (full name, versions).
_VERSIONED_NAMES = {
    "AGPL": ("GNU Affero General Public License", ["3.0"]),
    "Apache": ("Apache License", ["2.0"]),
    "CC-BY": ("Creative Commons Attribution", _CC_VERSIONS),
    "CC-BY-NC": ("Creative Commons Attribution-NonCommercial", _CC_VERSIONS),
    "CC-BY-NC-ND": (
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
        _CC_VERSIONS,
    ),
    "CC-BY-NC-SA": (
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        _CC_VERSIONS,
    ),
    "CC-BY-ND": ("Creative Commons Attribution-NoDerivatives", _CC_VERSIONS),
    "CC-BY-SA": ("Creative Commons Attribution-ShareAlike", _CC_VERSIONS),
    "CC0": ("Creative Commons Zero", ["1.0"]),
    "EPL": ("Eclipse Public License", ["1.0", "2.0"]),
    "GPL": ("GNU General Public License", ["2.0", "3.0"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3.0"]),
    "MPL": ("Mozilla Public License", ["1.1", "2.0"]),
}

# Precomputed scan `digest` of each long license's published text. The Apache License is also
# distributed without its appendix, and without the line that ends its terms.
_LONG_LICENSE_DIGESTS = {
    "465c0b1710f277ed651a3b35aacd3e49cb686e679f396dd77faef754769697c8": "Apache-2.0",
    "108472c690cd6c30d0f89b9d8902ac6eae5a43c1cf01710dc5389b04dada733a": "Apache-2.0",
    "0828cb31b87462656bc37a62b079fb7d5dd4b21049f02202c528bc5ac5c882b6": "Apache-2.0",
    "e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c": "Artistic-1.0-Perl",
    "c61063825d06577bee1bbffaf864a7cb3636db3bb42b09c37fcbea6ed0da3572": "CC0-1.0",
    "a52ade75e42029c853f718f5ffdc321c3101f428e723035dd126c8c1248ca8f9": "GFDL-1.2",
    "45858bdb704677188cab58efff17aad91bb01b805d8084b20f2dadf451fa4103": "GFDL-1.3",
    "415e1cbe182c8e01d8eef529a7989e725e12684f9996e71989919c2c294624d8": "GPL-1.0",
    "8e82fba5a143a26bc28aa8637f3d6d50d4e1a5f2148954b0cd670a0b2e1632ae": "GPL-2.0",
    "641b2023c60a052ec3762c30d16f4e5f507e697afdb8891519fab474289672d6": "GPL-3.0",
    "9c605ac1baafe7fecfa5992647a430501a3e1d758205af8d28443f7b487d6cd4": "LGPL-2.0",
    "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce": "LGPL-2.1",
    "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98": "LGPL-3.0",
    "05473efb1d4b0d464200a7cc735a72d8cee99d3e146f1152d2b9007e1343b8cf": "MPL-1.1",
    "86def89f6c27e0d338c450dcb879a9cb010f8115eadfcaf3b374f338af6f9723": "MPL-2.0",
}


def built_in_digests(spark: SparkSession) -> DataFrame:
    """Return (digest, license) rows for `built_in_licenses` and the full texts of long licenses."""
    digests = [bytes.fromhex(digest) for digest in _LONG_LICENSE_DIGESTS]
    precomputed = pa.table(
        {"digest": digests, "license": list(_LONG_LICENSE_DIGESTS.values())}
    )
    return license_digests(built_in_licenses(spark)).unionByName(
        spark.createDataFrame(precomputed)
    )


def built_in_licenses(spark: SparkSession) -> DataFrame:
    """Return common short licenses, standard headers of long licenses, and one-line notices."""
    spdx_ids, texts = zip(*_iter_license_texts(), *_iter_license_notices())
    return repartition_for_parallelism(
        spark.createDataFrame(pa.table({"license": spdx_ids, "text": texts})), "text"
    )


def read_license_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read licenses from a directory of `<identifier>.txt` files, such as the SPDX License List."""
    texts = spark.read.text(literal_path(path), wholetext=True, pathGlobFilter="*.txt")
    license_id = regexp_replace("_metadata.file_name", r"\.txt$", "")
    return texts.select(license_id.alias("license"), col("value").alias("text"))


def _iter_license_texts() -> Iterator[tuple[str, str]]:
    """Yield bundled texts, their titled and untitled variants, and headers' first paragraphs."""
    for file in (files(__package__) / "license_texts").iterdir():
        spdx_id = file.name.removesuffix(".txt")
        text = file.read_text(encoding="utf-8")
        _title, _copyright, *paragraphs = text.split("\n\n")
        yield spdx_id, text
        yield spdx_id, "\n\n".join(paragraphs)
        if spdx_id in _UNVERSIONED_NAMES:
            names = [spdx_id, spdx_id.partition("-")[0], *_UNVERSIONED_NAMES[spdx_id]]
            for title, name in product(_TITLES, names):
                yield spdx_id, "\n\n".join([title.format(name, spdx_id), *paragraphs])
        else:
            yield spdx_id, paragraphs[0]


def _iter_license_notices() -> Iterator[tuple[str, str]]:
    yield ALL_RIGHTS_RESERVED, "All rights reserved."
    for spdx_id, names in _iter_license_names():
        yield spdx_id, f"SPDX-License-Identifier: {spdx_id}"
        names += [f"{name} License" for name in names if "license" not in name.lower()]
        for phrases in product(_SUBJECTS, _VERBS, _ARTICLES, names):
            yield spdx_id, " ".join(phrases)


def _iter_license_names() -> Iterator[tuple[str, list[str]]]:
    for spdx_id, aliases in _UNVERSIONED_NAMES.items():
        yield spdx_id, [spdx_id, *aliases]
    for base_id, (name, versions) in _VERSIONED_NAMES.items():
        for version in versions:
            short_version = version.removesuffix(".0")
            names = [f"{base_id} {version}", f"{name} {version}"]
            if name.startswith("Creative Commons"):
                names.append(f"{name} {version} International")
            else:
                names += map(
                    " ".join,
                    product(
                        [base_id, name], ["v", "version"], [version, short_version]
                    ),
                )
            yield f"{base_id}-{version}", names
