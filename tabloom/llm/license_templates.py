"""Templates for common licence phrases and notices."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A licence notice with its label and minimum match score. A ``min_score`` of 1 requires a word-for-word match."""

    label: str
    text: str
    min_score: float = 0.8


# Short phrases that must match word for word.
BASE_PHRASES = (
    Template("cc-by", "cc by", 1.0),
    Template("gpl", "general public license", 1.0),
    Template("reserved", "all rights reserved", 1.0),
)

# Licence names, and the standard notices and clauses that their publishers ask authors to include.
NOTICES = (
    Template("agpl", "GNU Affero General Public License", 1.0),
    Template("apache-2.0", "Licensed under the Apache License, Version 2.0", 0.85),
    Template(
        "apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    Template("cc-by", "Creative Commons Attribution", 1.0),
    Template("cc-by-nc", "CC BY-NC", 1.0),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial", 1.0),
    Template("cc-by-nd", "CC BY-ND", 1.0),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives", 1.0),
    Template("cc-by-sa", "CC BY-SA", 1.0),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike", 1.0),
    Template("cc0", "CC0 1.0", 1.0),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    Template("lgpl", "GNU Lesser General Public License", 1.0),
    Template("mit", "under the MIT License", 1.0),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

DEFAULT_TEMPLATES = BASE_PHRASES + NOTICES
