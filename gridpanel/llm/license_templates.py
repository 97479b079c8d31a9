"""License name phrases and standard notice templates used for license detection."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license notice template. ``marker`` is the keyword that distinguishes it from similarly worded licenses.

    A match without the marker is still reported, but has no ``label``. Templates with unique wording need no marker.
    """

    label: str
    marker: str | None
    text: str


PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# The standard headers and opening grants of public licenses, and common one-line notices.
TEMPLATES = (
    LicenseTemplate("gpl", "gnu", "licensed under the GNU General Public License"),
    LicenseTemplate(
        "gpl",
        "gnu",
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        "GNU General Public License as published by the Free Software Foundation",
    ),
    LicenseTemplate(
        "lgpl", "lesser", "under the terms of the GNU Lesser General Public License"
    ),
    LicenseTemplate(
        "agpl", "affero", "under the terms of the GNU Affero General Public License"
    ),
    LicenseTemplate(
        "apache", "apache", "Licensed under the Apache License, Version 2.0"
    ),
    LicenseTemplate("mit", "mit", "Released under the MIT License"),
    LicenseTemplate(
        "mit",
        None,
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction",
    ),
    LicenseTemplate(
        "bsd",
        None,
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        None,
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted",
    ),
    LicenseTemplate(
        "mpl",
        "mozilla",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    LicenseTemplate(
        "unlicense",
        None,
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseTemplate(
        "cc-by", "attribution", "licensed under a Creative Commons Attribution License"
    ),
    LicenseTemplate("cc-by-nc", "nc", "Licensed under CC BY-NC"),
    LicenseTemplate(
        "cc-by-nc",
        "noncommercial",
        "Creative Commons Attribution-NonCommercial License",
    ),
    LicenseTemplate("cc-by-sa", "sa", "Licensed under CC BY-SA"),
    LicenseTemplate(
        "cc-by-sa", "sharealike", "Creative Commons Attribution-ShareAlike License"
    ),
    LicenseTemplate("cc0", "cc0", "CC0 Universal Public Domain Dedication"),
    LicenseTemplate("all-rights-reserved", None, "All rights reserved"),
)
