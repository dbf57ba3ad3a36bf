"""Default templates for license detection."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference text that identifies a license.

    A text block matches if it contains at least the fraction ``containment`` of the template's distinct
    words. A ``verbatim`` template must also appear in the block as an exact phrase.
    """

    label: str
    text: str
    containment: float = 0.85
    verbatim: bool = False


def phrase_template(label: str, text: str) -> LicenseTemplate:
    return LicenseTemplate(label, text, containment=1.0, verbatim=True)


# Names of the four most common license families.
BASE_PHRASES = (
    phrase_template("gpl", "gnu general public license"),
    phrase_template("apache", "apache license"),
    phrase_template("cc-by", "cc by"),
    phrase_template("mit", "mit license"),
)

# Names of additional licenses and of variants that restrict use.
EXTRA_PHRASES = (
    phrase_template("agpl", "gnu affero general public license"),
    phrase_template("lgpl", "gnu lesser general public license"),
    phrase_template("gfdl", "gnu free documentation license"),
    phrase_template("mpl", "mozilla public license"),
    phrase_template("bsd", "bsd license"),
    phrase_template("cc-by", "creative commons attribution"),
    phrase_template("cc-by-nc", "cc by nc"),
    phrase_template("cc-by-nd", "cc by nd"),
    phrase_template("cc-by-sa", "cc by sa"),
    phrase_template("cc0", "cc0 1 0"),
    phrase_template("all-rights-reserved", "all rights reserved"),
)

# Opening text of the standard notices, which are often reworded and may not name their license.
NOTICES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met: Redistributions of source code must retain the above "
        "copyright notice, this list of conditions and the following disclaimer.",
    ),
    LicenseTemplate(
        "apache",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or "
        "implied. See the License for the specific language governing permissions and limitations.",
    ),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, "
        "or (at your option) any later version.",
    ),
    LicenseTemplate(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
        "MPL was not distributed with this file, You can obtain one",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted, provided that the above copyright notice and this permission notice appear in all "
        "copies.",
        containment=0.95,
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, "
        "modify, publish, use, compile, sell, or distribute this software, either in source code form or as a "
        "compiled binary, for any purpose, commercial or non-commercial, and by any means.",
    ),
)

TEMPLATES = BASE_PHRASES + EXTRA_PHRASES + NOTICES
