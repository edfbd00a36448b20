unnest(['bicycle', 'car', 'motorcycle', 'bus', 'truck']) AS vehicle, unnest([{vehicles}]) AS counted
