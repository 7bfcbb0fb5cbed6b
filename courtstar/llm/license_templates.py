"""Default templates for license scanning."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A labeled license text and its minimum match score. A score of 1 requires an exact match."""

    label: str
    text: str
    min_score: float = 1.0


# Phrases that identify a license family.
KEY_PHRASES = (
    Template("cc-by", "cc by"),
    Template("gpl", "general public license"),
    Template("reserved", "all rights reserved"),
)

# Public license names. These can differ by a single word, so they require an exact match.
NAMES = (
    Template("agpl", "GNU Affero General Public License"),
    Template("apache-2.0", "Apache License, Version 2.0"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc0", "CC0 1.0"),
    Template("gpl-2.0", "GNU General Public License, version 2"),
    Template("gpl-3.0", "GNU General Public License, version 3"),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("mit", "the MIT License"),
)

# Opening sentences of standard license notices. Copies are often edited, so matching is fuzzy.
NOTICES = (
    Template(
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License.",
        0.75,
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        0.75,
    ),
    Template(
        "creative-commons",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        0.75,
    ),
    Template(
        "gnu-notice",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
        0.75,
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with "
        "or without fee is hereby granted",
        0.75,
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        0.75,
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        0.75,
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        0.75,
    ),
)

TEMPLATES = (*KEY_PHRASES, *NAMES, *NOTICES)
