"""Photo processing: upload validation, EXIF extraction and license plate recognition.

None of these operations shuffle a photo's binary content.
"""
