"""Reports, detections, graph analyses, sketches and models over historical failed sign-ins."""
