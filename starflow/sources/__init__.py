"""Sources: raw JSON folders, the play-log loader and the catalogue loader."""
