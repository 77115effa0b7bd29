-- One row per pixel of every scan.
SELECT unnest(range(784))::INT AS pixel, unnest(flatten(pixels))::INT AS value FROM digit_images
