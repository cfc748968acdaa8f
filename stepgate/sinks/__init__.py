"""Result frames, CSV results and text reports."""
