"""Text templates for licence detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A licence notice template. Square brackets mark key phrases that must match word for word."""

    label: str
    wording: str


# Name-only templates for the three most common licence families.
NAME_TEMPLATES = (
    LicenseTemplate("mit", "[MIT License]"),
    LicenseTemplate("apache", "[Apache License]"),
    LicenseTemplate("gpl", "[General Public License]"),
)

# Standard notices and the opening sentences of public licence texts.
NOTICE_TEMPLATES = (
    LicenseTemplate(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "[without restriction]",
    ),
    LicenseTemplate("mit", "[SPDX-License-Identifier: MIT]"),
    LicenseTemplate("apache-2.0", "Licensed under the [Apache License], Version [2.0]"),
    LicenseTemplate("apache-2.0", "[SPDX-License-Identifier: Apache-2.0]"),
    LicenseTemplate("gpl-2.0", "under the GNU [General Public License], [version 2]"),
    LicenseTemplate("gpl-3.0", "under the GNU [General Public License], [version 3]"),
    LicenseTemplate(
        "gpl-2.0",
        "under the terms of the [GNU General Public License] as published by the Free Software "
        "Foundation; either [version 2] of the License",
    ),
    LicenseTemplate(
        "gpl-3.0",
        "under the terms of the [GNU General Public License] as published by the Free Software "
        "Foundation, either [version 3] of the License",
    ),
    LicenseTemplate("lgpl", "[Lesser General Public License]"),
    LicenseTemplate("agpl", "[Affero General Public License]"),
    LicenseTemplate(
        "mpl-2.0", "subject to the terms of the [Mozilla Public License], v. [2.0]"
    ),
    LicenseTemplate(
        "bsd",
        "[Redistribution and use] in source and binary forms, with or without modification, "
        "[are permitted] provided that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose "
        "[with or without fee] is hereby granted",
    ),
    LicenseTemplate(
        "unlicense", "[free and unencumbered software] released into the public domain"
    ),
    LicenseTemplate("cc0", "[CC0 1.0]"),
    LicenseTemplate("cc-by", "[CC BY 4.0]"),
    LicenseTemplate(
        "cc-by", "under a [Creative Commons Attribution 4.0] International License"
    ),
    LicenseTemplate("cc-by-sa", "[CC BY-SA]"),
    LicenseTemplate("cc-by-sa", "[Creative Commons Attribution-ShareAlike]"),
    LicenseTemplate("cc-by-nc", "[CC BY-NC]"),
    LicenseTemplate("cc-by-nc", "[Creative Commons Attribution-NonCommercial]"),
    LicenseTemplate("all-rights-reserved", "[All rights reserved]"),
)
